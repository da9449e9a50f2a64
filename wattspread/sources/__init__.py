"""Table readers, feed normalisation and insert-if-absent writers."""
