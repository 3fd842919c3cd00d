"""Path rules of the local book tree, the mirror and the destination store.

Local paths look like ``./data/books/1/2/3/1234/1234.txt``; the mirror lists
the same files relative to ``./data/books/``; the destination store keys them
as ``<prefix>/data/books/...`` (the local path without its leading ``.``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOOKS_ROOT = "./data/books/"
DEFAULT_PREFIX = "library-data"
RDF_TEMPLATE_HEAD = "./data/catalog/cache/epub/"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: Column | str) -> Column:
    """Last path segment."""
    return F.substring_index(_col(path), "/", -1)


def is_text_name(name: Column | str) -> Column:
    """The name contains ``.txt`` (case-sensitive substring test)."""
    return _col(name).contains(".txt")


def name_stem(name: Column | str) -> Column:
    """The name up to its first ``.``."""
    return F.substring_index(_col(name), ".", 1)


def is_candidate_name(name: Column | str) -> Column:
    """A book text file: contains ``.txt`` and no ``-``, and its stem is ASCII digits."""
    n = _col(name)
    return is_text_name(n) & ~n.contains("-") & name_stem(n).rlike(r"^[0-9]+\z")


def candidate_id(name: Column | str) -> Column:
    """The numeric id of a candidate name (leading zeros drop), else NULL."""
    n = _col(name)
    return F.when(is_candidate_name(n), (name_stem(n)).try_cast("bigint"))


def raw_id(name: Column | str) -> Column:
    """The scorer's id: the name cut before its first ``.txt``, kept as text."""
    return F.substring_index(_col(name), ".txt", 1)


def relative_to_books(path: Column | str) -> Column:
    """``./data/books/a/b.txt`` -> ``a/b.txt``; other paths are left as they are."""
    p = _col(path)
    return F.when(p.startswith(BOOKS_ROOT), F.substring(p, len(BOOKS_ROOT) + 1, 1 << 30)).otherwise(p)


def destination_key(path: Column | str, prefix: str = DEFAULT_PREFIX) -> Column:
    """Object key of a local path: prefix + the path without its first character."""
    p = _col(path)
    return F.concat(F.lit(prefix), F.substring(p, 2, 1 << 30))


def local_path_of_key(key: Column | str, prefix: str = DEFAULT_PREFIX) -> Column:
    """Inverse of ``destination_key`` for keys under ``prefix + '/'``."""
    k = _col(key)
    return F.concat(F.lit("./"), F.substring(k, len(prefix) + 2, 1 << 30))


def rdf_path(book_id: Column | str) -> Column:
    """Where the metadata record of a numeric book id lives."""
    i = _col(book_id).cast("string")
    return F.concat(F.lit(RDF_TEMPLATE_HEAD), i, F.lit("/pg"), i, F.lit(".rdf"))


def rdf_id(path: Column | str) -> Column:
    """Digits between ``pg`` and ``.rdf`` in a record path, as a number."""
    return (F.regexp_extract(_col(path), r"pg([0-9]+)\.rdf$", 1)).try_cast("bigint")


def resolve_location(location: Column | str, root: str, strip: int = len("./data")) -> Column:
    """Swap the first ``strip`` characters of a catalog location for ``root``."""
    loc = _col(location)
    return F.concat(F.lit(root), F.substring(loc, strip + 1, 1 << 30))
