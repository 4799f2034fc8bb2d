"""Alternative stock scoring and selection strategies."""
