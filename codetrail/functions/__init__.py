"""Column functions: pure Catalyst expressions, no Python UDFs."""

from codetrail.functions.text import as_text, author_identity, contains_any, mentions_fix, utc
from codetrail.functions.licenses import LICENSES, license_label, is_license_path
from codetrail.functions.databases import DATABASES, database_tags
from codetrail.functions.build import BUILD_SYSTEMS_BY_LANG, build_system

__all__ = [
    "as_text", "author_identity", "contains_any", "mentions_fix", "utc",
    "LICENSES", "license_label", "is_license_path",
    "DATABASES", "database_tags",
    "BUILD_SYSTEMS_BY_LANG", "build_system",
]
