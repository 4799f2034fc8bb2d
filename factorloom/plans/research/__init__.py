"""The core strategy pipeline: data cleaning, factor computation, stock selection and evaluation."""
