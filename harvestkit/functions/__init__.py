"""Column expressions.  Each takes Columns and returns a Column; none is a UDF."""

from harvestkit.functions.classify import (
    class_label,
    file_class,
    file_type,
    project_type,
    topic_codes,
    topic_text,
)
from harvestkit.functions.text import (
    clean_keywords,
    file_extension,
    is_bot_challenge,
    project_slug,
    short_label,
    strip_tags,
    strip_unicode_space,
)

__all__ = [
    "class_label",
    "clean_keywords",
    "file_class",
    "file_extension",
    "file_type",
    "is_bot_challenge",
    "project_slug",
    "project_type",
    "short_label",
    "strip_tags",
    "strip_unicode_space",
    "topic_codes",
    "topic_text",
]
