"""The corpus operators on small rows made up for these tests, against plain versions of what they compute."""

import os
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import corpus_queries, near_duplicates
from tarmac.llm.calibration import fit_isotonic
from tarmac.llm.components import connected_components
from tarmac.llm.html_text import extract_text, page_text
from tarmac.llm.language_id import identify_language, language_samples
from tarmac.llm.line_dedup import add_documents, count_lines, delete_documents, drop_common_lines, shard_filters, update_filters
from tarmac.llm.mixing import Mix, mix_sources
from tarmac.llm.near_duplicates import Sampling, drop_near_duplicates, near_duplicate_classes
from tarmac.llm.piece_tokens import PieceCodec, read_vocabulary
from tarmac.llm.quality_rules import clean_by_line
from tarmac.llm.toxicity import Restorer, learn_characters
from tarmac.llm.vector_search import VantageTree, nearest

ODD = [None, "", " ", "\n\n", "a", "a a a a", "The end.\nThe end.\nx | y | z"]


@pytest.fixture(scope="module")
def prose():
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(3000)]
    return [" ".join(rng.choice(words, 200)) for _ in range(30)]


def table(spark, texts, **more):
    rows = [(i, t, *[v[i % len(v)] for v in more.values()]) for i, t in enumerate(texts)]
    types = "".join(f", {name} string" for name in more)
    return spark.createDataFrame(rows, f"doc_id long, text string{types}")


def test_quality_rules_count_like_plain_python(spark, prose):
    texts = ODD + prose + [prose[0] + " " + prose[0], " ".join(w + "###" for w in prose[1].split())]
    rows = clean_by_line(table(spark, texts, quality=["old"])).select("doc_id", "quality.*").collect()
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        again = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        assert (r.n_words, r.n_repeat_words) == (len(words), len(again))
    kept = {r.doc_id for r in rows if r.kept}
    assert kept == set(range(len(ODD), len(ODD) + len(prose)))


def test_signs_of_lists_headings_and_quotes_are_not_marked_words(spark, prose):
    words = prose[0].split()
    items = [f"{sign} {w}" for sign, w in zip(["*", "#", ">", "  *", "  >", "> >", "  •", "##"] * 10, words)]
    marked = ["word### more", "WORD!! more", "one | two | three"]
    rows = clean_by_line(table(spark, ["\n".join(items), "\n".join(items + marked)])).select("doc_id", "quality.*").orderBy("doc_id").collect()
    assert [r.cleaned for r in rows] == ["\n".join(items)] * 2
    assert rows[0].kept and rows[1].n_lost_words == 9


def test_rules_can_be_filtered_on(spark, prose):
    assert clean_by_line(table(spark, prose)).where("quality.kept").count() == len(prose)


def test_near_duplicates_and_copies_share_a_class(spark, prose):
    near = " ".join(["changed", *prose[0].split()[1:]])
    texts = [*prose, prose[0], near, *ODD]
    rows = near_duplicate_classes(table(spark, texts)).collect()
    classes = {r.doc_id: r.class_id for r in rows}
    n = len(prose)
    assert classes[0] == classes[n] == classes[n + 1] == 0
    assert [classes[i] for i in range(1, n)] == list(range(1, n))
    assert classes[n + 2] == classes[n + 3] == n + 2
    left = drop_near_duplicates(table(spark, texts + texts[:3], text_key=["clash"]))
    assert left.columns == ["doc_id", "text", "text_key"]
    assert left.count() == len(set(classes.values()))


def test_near_duplicates_find_what_comparing_all_pairs_finds(spark, prose):
    rng = np.random.default_rng(11)
    texts = []
    for base in prose[:20]:
        words = [f"{w}{i}" for i, w in enumerate(base.split())]
        for changed in (0, 1, 2, 3, 4, 6, 8, 12):
            copy = list(words)
            for at in rng.choice(len(copy), changed, replace=False):
                copy[at] = f"new{at}"
            texts.append(" ".join(copy))
    sets = [set(zip(*[t.split()[k:] for k in range(5)])) for t in texts]
    alike = [(i, j, len(sets[i] & sets[j]) / len(sets[i] | sets[j])) for i in range(len(texts)) for j in range(i)]
    classes = {r.doc_id: r.class_id for r in near_duplicate_classes(table(spark, texts)).collect()}
    for low, high, least in ((0.8, 0.9, 0.9), (0.9, 1.01, 0.99)):
        band = [classes[i] == classes[j] for i, j, like in alike if low <= like < high]
        assert len(band) > 10 and np.mean(band) >= least
    assert not any(classes[i] == classes[j] for i, j, like in alike if like == 0)


def test_large_groups_are_joined_over_their_parts(spark, prose):
    words = [f"{w}{i}" for i, w in enumerate((prose[0] + " " + prose[1]).split())]
    texts = [" ".join(f"new{i}" if at == i % len(words) else w for at, w in enumerate(words)) for i in range(700)]
    classes = near_duplicate_classes(table(spark, texts + ["", None, "other words"])).collect()
    assert {r.class_id for r in classes if r.doc_id < 700} == {0}
    assert {r.doc_id: r.class_id for r in classes if r.doc_id >= 700} == {700: 700, 701: 700, 702: 702}
    assert near_duplicate_classes(table(spark, texts).limit(0)).count() == 0


def test_texts_in_different_parts_of_a_band_are_compared(spark, prose, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART_ROWS", 1)
    texts = [" ".join(["changed", *t.split()[1:]]) for t in prose[:10]] + prose[:10]
    # With a single band, texts in different parts have no second chance to meet.
    rows = near_duplicate_classes(table(spark, texts), rules=Sampling(bands=1, band_draws=1)).collect()
    assert {r.doc_id: r.class_id for r in rows} == {i: i % 10 for i in range(20)}


def test_links_outside_the_likeliest_tree_count(spark, prose):
    # So few draws misjudge most links; all texts that share a draw are to be compared all the same.
    rules = Sampling(draws=16, bands=16, band_draws=1, allowance=1.0, idf_pull=0)
    texts = []
    for base in prose[:8]:
        words = [f"{w}{i}" for i, w in enumerate(base.split())]
        texts += [" ".join(words[4 * k : 4 * k + 100]) for k in range(20)]
    sets = [set(zip(*[t.split()[k:] for k in range(5)])) for t in texts]
    alike = {(i, j) for i in range(len(texts)) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    classes = {r.doc_id: r.class_id for r in near_duplicate_classes(table(spark, texts), rules=rules).collect()}
    assert len(alike) > 250 and all(classes[i] == classes[j] for i, j in alike)


def test_components_of_a_chain_and_of_nothing(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (5, 5)], "a long, b long")
    assert {tuple(r) for r in connected_components(chain).collect()} == {(i, 0) for i in range(41)} | {(90, 90), (91, 90)}
    assert connected_components(chain.limit(0)).count() == 0


def test_piece_ids_equal_the_library():
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    codec, library = PieceCodec(read_vocabulary(file)), SentencePieceProcessor(model_file=file)
    rng = np.random.default_rng(1)
    texts = ["", " ", "</s> <s>", " " * 50 + "x" + "=" * 90] + ["".join(rng.choice(list("ab thelo  ▁.,12日🤖éß\n=-²\0"), 40)) for _ in range(500)]
    for text in texts:
        ids = codec.encode(text).tolist()
        assert ids == library.encode(text, add_eos=True)
        assert codec.decode(ids) == library.decode(ids)


def test_line_dedup_is_reversible(spark):
    docs = table(spark, ["Menu \nbody %d" % i for i in range(12)] + ODD)
    more = table(spark, ["menu\nextra"] * 3)
    refs = count_lines(docs)
    filters = shard_filters(refs, 10)
    grown = add_documents(refs, more)
    back = delete_documents(grown, more)
    assert {tuple(r) for r in back.collect()} == {tuple(r) for r in refs.collect()}
    fewer = delete_documents(refs, docs.where("doc_id < 5"))
    for table_, filter_, dropped in ((refs, filters, 12), (fewer, update_filters(filters, refs, fewer, 10), 0)):
        rows = drop_common_lines(docs, table_, filter_, 10).select("doc_id", "lines.*").collect()
        assert len(rows) == 12 + len(ODD)
        assert sum(r.n_dropped for r in rows) == dropped
    assert drop_common_lines(docs.limit(0), refs, filters, 10).count() == 0


def test_mix_keeps_all_documents_and_its_limit(spark):
    docs = table(spark, ["w " * 10] * 90 + [None] * 3, source=["big"] * 8 + ["small", None])
    rows = mix_sources(docs, mix=Mix(most_repeats=2.0)).select("doc_id", "source", "mix.*").collect()
    times = Counter(r.doc_id for r in rows)
    assert set(times) == set(range(93)) and max(times.values()) == 2
    assert all(0 <= r.place <= 1 for r in rows)
    assert mix_sources(docs.limit(0)).count() == 0


def test_languages_by_dictionary(spark):
    docs = table(spark, ["the cat and the dog went home together", "der Hund und die Katze gingen nach Hause"] * 30, lang=["en", "de"])
    samples = language_samples(docs)
    asked = table(spark, ["the dog and the cat went together", "die Katze und der Hund gingen", None, "12 !", ""])
    assert [r[0] for r in identify_language(asked, samples).orderBy("doc_id").select("language.lang").collect()] == ["en", "de", "und", "und", "und"]
    assert identify_language(asked, {}).where("language.lang <> 'und'").count() == 0


def test_copies_of_a_text_do_not_crowd_out_a_language(spark):
    texts = [f"word{'abcdefghij'[i % 10] * (i // 10 + 1)}" for i in range(50)]
    docs = table(spark, texts + ["copied text"] * 5000, lang=["en"])
    assert len(language_samples(docs, texts=20)["en"].split()) in (20, 21)
    long = table(spark, ["a" * 5000 + "b" * 5000 + str(i) for i in range(40)], lang=["en"])
    assert b"b" in language_samples(long, chars=100)["en"]


def test_hidden_words_are_restored(spark):
    # Made-up text that spells mild insults in disguise.
    restorer = Restorer(learn_characters(table(spark, ["an idiot and a clown talk of stupid trash, the loser said"] * 50)))
    shown = restorer.restore("1d10t cl0wn s t u p i d tra$h looooser plain")
    assert shown == "idiot clown stupid trash loser plain"


def test_words_are_found_inside_spaced_out_writing(spark):
    # Made-up text that spells mild insults in disguise.
    restorer = Restorer(learn_characters(table(spark, ["such a moron and an idiot, you said today"] * 50)))
    known = {"moron", "idiot"}
    for text, word in (("such a m o r o n today", "moron"), ("y o u i d i o t", "idiot"), ("m  o  r  o  n", "moron"), ("1 d i o t", "idiot")):
        assert word in restorer.words(text, known)
    assert restorer.restore("1 2 3 4 5") == "1 2 3 4 5"
    assert known <= restorer.words("y o u " * 50 + "m o r o n i d i o t", known)


def test_menus_and_notices_go_and_lists_stay(spark, prose):
    menu, gap = ["Home", "Products", "About us", "Contact", "Login"], " " * 40
    lost = [*menu, "Alle Rechte vorbehalten", f"home{gap}|{gap}news{gap}| more"]
    stay = ["Eggs", "Milk", "A sentence ends here.", "* Bread", "* Butter", "* Jam", "* Tea", "* Salt"]
    (row,) = clean_by_line(table(spark, ["\n".join([prose[0], *lost[:5], prose[1], *lost[5:], *stay])])).select("quality.*").collect()
    assert row.cleaned == "\n".join([prose[0], prose[1], *stay]) and row.kept


def test_a_mix_that_cannot_be_met_is_refused(spark):
    docs = table(spark, ["w " * 10] * 100, source=["big", "big", "big", "small", "small"])
    with pytest.raises(ValueError):
        mix_sources(docs, mix=Mix(entropy=0.5))
    counts = Counter(r.source for r in mix_sources(docs, mix=Mix(entropy=0.5, most_repeats=50)).select("source").collect())
    assert counts["big"] / sum(counts.values()) > 0.85


def test_number_signs_are_no_letters(spark):
    samples = language_samples(table(spark, ["the cat", "der Hund"], lang=["en", "de"]))
    found = identify_language(table(spark, ["½ ²", "①"]), samples).select("language.lang").collect()
    assert [r[0] for r in found] == ["und", "und"]


def test_filters_grow_with_the_exact_table(spark):
    few = count_lines(table(spark, ["a\nb"] * 3))
    many = add_documents(few, table(spark, ["\n".join(f"line {i}" for i in range(500))] * 3))
    filters = update_filters(shard_filters(few, 3), few, many, 3)
    docs = table(spark, ["line 7\nmine", "b"])
    assert [r[0] for r in drop_common_lines(docs, many, filters, 3).orderBy("doc_id").select("lines.kept").collect()] == ["mine", ""]


def test_isotonic_never_falls(spark):
    rows = spark.createDataFrame([(float(i), int(i % 3 == 0 or i > 60)) for i in range(100)], "s double, y int")
    assert (np.diff(fit_isotonic(rows, "s", "y")[1]) >= 0).all()


def test_page_text(spark):
    assert page_text("<p>one<p>two<script>no</script><div hidden>no</div><ul><li>a<li>b</ul>") == "one\n\ntwo\n\n- a\n- b"
    assert page_text("<table><tr><td>long name<td>1<tr><td>x<td>2</table>") == "long name  1\nx          2"
    pages = spark.createDataFrame([(None,), ("",), ("<![odd <b>",)], "html string")
    assert extract_text(pages).where("text is null").count() == 0
    clash = spark.createDataFrame([("old", "<b>new</b>", 1)], "text string, html string, `a.b` int")
    assert [r.asDict() for r in extract_text(clash).collect()] == [{"html": "<b>new</b>", "a.b": 1, "text": "new"}]


def test_preformatted_text_keeps_its_white_space():
    assert page_text("<pre>x = <b>1</b>\ny = 2</pre>") == "x = 1\ny = 2"
    assert page_text("<p>code<pre>\n  <i>if</i> a:\n\n    <i>b</i> <i>c</i>\n</pre><p>end") == "code\n\n  if a:\n\n    b c\n\nend"
    assert page_text("<table><tr><td><pre>  a\n    b</pre></table>") == "  a\n    b"


def test_all_that_browsers_show_is_text():
    assert page_text("<html><head><meta charset=utf-8><title>no</title><p>one<p>two") == "one\n\ntwo"
    assert page_text("<head><script>no</script>\nplain text") == "plain text"
    assert page_text("a <textarea>\n1 &lt; <b>2</textarea> b") == "a 1 < <b>2 b"
    assert page_text("<math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>no</annotation></math>") == "x=1"
    assert page_text("<svg><title>no</title><defs><text>no</text></defs><text>up</text><text>down</text></svg>") == "up\ndown"
    assert page_text("in <select><option>red<option selected>blue</select> now") == "in blue now"
    assert page_text("<select><option disabled>pick<option>red<option>blue</select>") == "red"
    assert page_text("<select multiple><optgroup label=warm><option>red</optgroup></select>") == "warm\nred"
    assert page_text("<input type=submit value=Send> <input type=hidden value=no><input type=checkbox value=no>") == "Send"


def test_hidden_parts_show_the_visible_elements_in_them():
    assert page_text("<div style='visibility:hidden'>no <b style='visibility: visible'>yes</b> no</div>") == "yes"
    assert page_text("<div style='display:none'>no <b style='visibility:visible;display:block'>no</b></div>x") == "x"
    assert page_text("<details>no<summary>more</summary><p>no</details><details open><summary>a</summary>b</details>") == "more\na\nb"
    assert page_text("<dialog>no</dialog><dialog open>yes</dialog>") == "yes"


def test_cells_stay_in_their_columns():
    assert page_text("<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e</table>") == "a  b  c\n   d  e"
    assert page_text("<table><tr><td colspan=2>wide title<td>c<tr><td>x<td>y<td>z</table>") == "wide title  c\nx  y        z"
    long = "n" * 60
    assert page_text(f"<table><tr><td>{long}<td>1<tr><td>x<td>2</table>") == f"{long}  1\n{'x':60}  2"
    text = page_text(f"<table><tr><td>{'word ' * 100}<td>1<tr><td>x<td>2</table>")
    assert text.split() == ["word"] * 40 + ["1"] + ["word"] * 60 + ["x", "2"]
    assert len({line.index(n) for line in text.split("\n") for n in "12" if n in line}) == 1


def test_lists_count_as_they_are_told():
    assert page_text("<ol start=0><li>a<li>b<li value=7>c<li>d</ol>") == "0. a\n1. b\n7. c\n8. d"


def test_stray_end_tags_leave_the_table_open():
    assert page_text("<div><table><tr><td>a</div><td>b</table>c</div>") == "a  b\n\nc"


@pytest.mark.parametrize("tag", ["<font>", "<font><p>x", "<ul><li>x", "<div></b>x", "<table><tr><td>", "<svg>"])
def test_deep_pages_take_time_by_their_length(tag):
    def seconds(n):
        start = time.process_time()
        page_text(tag * n)
        return time.process_time() - start

    assert seconds(40_000) < 10 * max(seconds(10_000), 0.05)


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    points = np.round(rng.normal(size=(700, 4)), 1)
    points[5:30] = points[5]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, None), (901, [0.0] * 4), (902, [1.0, None, 1.0, 1.0]), (903, [float("nan")] * 4)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(vectors, F.col("vec_id") % 50 == 0, k=6).collect()
    good = np.flatnonzero((points != 0).any(1))
    for q in range(0, 700, 50):
        scores = np.einsum("ij,j->i", points[good], points[q])
        best = [int(good[j]) for j in np.lexsort((good, -scores)) if good[j] != q][:6]
        assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == best
    tree = VantageTree.build(np.arange(700), points, float(np.sqrt((points**2).sum(1).max())))
    assert (tree.search(np.arange(5), points[:5], 6)[0] < 700).all()


@pytest.mark.parametrize("query", ["score_quality", "identify_languages", "find_toxic_documents"])
def test_classifiers_on_odd_tables(spark, odd_dir, query):
    scored = getattr(corpus_queries, query)(spark, odd_dir)
    bad = scored.where("score is null or score < 0 or score > 1").count()
    assert bad == 0 and scored.count() == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
