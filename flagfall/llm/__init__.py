"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package. All operators follow these conventions:

- Null text is treated as an empty string. Texts are processed in full, regardless of length.
- Empty input produces an empty result with the usual schema.
- Input columns are passed through regardless of name, except that an output column overwrites an
  input column with the same name.
- IDs may be null or duplicated: each row is always evaluated on its own content.
"""
