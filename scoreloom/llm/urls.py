"""Extract the host and path of a URL. Both are empty if the URL is null or has no ``://``."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, translate

from scoreloom.llm.documents import sanitize_text

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def url_host(url: Column | str = "url") -> Column:
    """Extract the host: the text after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lowercased."""
    host = regexp_extract(sanitize_text(url), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str = "url") -> Column:
    """Extract the path: the text after the host up to ``?`` or ``#``."""
    return regexp_extract(sanitize_text(url), _HOST_AND_PATH_PATTERN, 2)
