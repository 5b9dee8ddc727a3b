"""Operators that prepare a text corpus for training language models.

Operators read only the columns the caller specifies, so other columns may have any name. IDs are integers.
Nothing else in the library depends on this package.
"""

from wardlens.session import register_pickle_by_value

register_pickle_by_value(__name__)
