"""Operators that prepare a text corpus for language model training. The rest of the library does not depend on them."""

from permitlake.session import register_pickle_by_value

register_pickle_by_value(__name__)
