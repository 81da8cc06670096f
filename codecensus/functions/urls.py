"""Column functions for parsing repository URLs and deriving deduplication keys."""

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    substring_index,
)


class Identity(StrEnum):
    """Strategy for deciding whether two URLs refer to the same repository."""

    NAME = "name"  # match on the last path segment, regardless of owner
    URL = "url"  # exact match on the full URL


def without_trailing_slashes(url: Column) -> Column:
    return rtrim(url, lit("/"))


def repo_name(url: Column) -> Column:
    """Return the last path segment, preserving case, spaces, ``.git`` and query strings."""
    return substring_index(without_trailing_slashes(url), "/", -1)


def repo_key(url: Column, identity: Identity = Identity.NAME) -> Column:
    return repo_name(url) if Identity(identity) is Identity.NAME else url


def is_usable(url: Column) -> Column:
    """Return false if the URL is null, empty or contains only slashes."""
    return url.isNotNull() & (without_trailing_slashes(url) != "")


def host_and_owner(url: Column) -> tuple[Column, Column]:
    """Return the first two segments after the scheme, or empty strings if there is no third."""
    address = regexp_replace(without_trailing_slashes(url), r"(?s)^.*?://", "")
    pattern = r"^([^/]*+)/([^/]*+)/"
    return regexp_extract(address, pattern, 1), regexp_extract(address, pattern, 2)
