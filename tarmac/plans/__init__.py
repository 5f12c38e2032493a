"""Warehouse jobs and reports.

Each module offers DataFrame-to-DataFrame builders (pure, lazy) and query
functions ``name(spark, base_dir, ...)`` that read the input tables from
``base_dir`` and return the result without writing anything. The jobs that
write staging, detail and mart tables and advance load markers live in
``tarmac.plans.jobs``.
"""
