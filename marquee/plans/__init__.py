"""The movie-catalogue jobs, built from the generic operators."""
