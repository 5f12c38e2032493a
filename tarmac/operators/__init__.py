"""Generic DataFrame operators; keys and columns are arguments, I/O stays at the edges."""
