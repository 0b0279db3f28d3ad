"""Generic DataFrame operators, independent of the movie schema."""
