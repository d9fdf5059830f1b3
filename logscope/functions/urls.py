"""Page and subject of a visited URL, by text rules rather than URL parsing.

``parse_url`` is avoided on purpose: it rejects a space in the path, and the
lenient form drops hosts with an underscore, while visit logs carry both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme, optional user@, then the first label of the host (group 1), the rest
# of the authority, and the slash that starts the path.
SUBJECT_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^./:?#]*)[^/]*/"


def url_page(line: Column) -> Column:
    """Text after the last ``/``; the whole line when it has none.

    Query strings, fragments, case and spaces stay; a trailing slash gives
    the empty page.
    """
    return F.substring_index(line, "/", -1)


def url_subject(line: Column) -> Column:
    """First label of the URL host, or NULL when the line does not match.

    ``https``, ports and ``user@`` prefixes are accepted; case is kept and
    ``www`` is an ordinary subject. A URL with no path, a bare word or a
    line with leading spaces gives NULL (malformed).
    """
    return F.when(line.rlike(SUBJECT_PATTERN), F.regexp_extract(line, SUBJECT_PATTERN, 1))
