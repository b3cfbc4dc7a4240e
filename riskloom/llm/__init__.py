"""Text corpus preprocessing for language model training.

Unless documented otherwise, `documents` is a DataFrame with an integer `doc_id` and a string `text`. Operators use
only these two columns, so other input columns cannot collide with intermediate ones. An output column replaces any
existing column of the same name. Nothing else in the library depends on this subpackage.
"""
