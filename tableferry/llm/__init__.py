"""Text preprocessing operators for language model training. Nothing else in the library depends on them."""
