"""Column helpers for skill-tag lists and skill profiles.

A posting stores its tags as an array. The analytics read them the way the cleaned table stores them: the non-null
elements joined with commas, then split again at every comma and stripped of U+0020 spaces. That round trip is kept
on purpose, so a tag containing a comma becomes two tags and a posting without tags has one blank tag.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TAG_SEPARATOR = ","


def join_tags(slugs: Column, sep: str = TAG_SEPARATOR) -> Column:
    """Join the non-null elements of a tag array; a null or empty array becomes the empty string."""
    return F.concat_ws(sep, slugs)


def split_tags(text: Column, sep: str = TAG_SEPARATOR) -> Column:
    """Split joined tags at every separator and strip leading and trailing spaces, keeping order, repeats and blanks."""
    return F.transform(F.split(text, sep, -1), lambda t: F.trim(t))


def posting_tags(slugs: Column) -> Column:
    """A posting's tags from its raw tag array: the join-then-split round trip of :func:`join_tags` and
    :func:`split_tags`. Never null; a posting with no tags yields ``[""]``."""
    return split_tags(join_tags(slugs))


def clean_tags(tags: Column) -> Column:
    """Drop blank tags and keep the first of each repeated tag, in order."""
    return F.array_distinct(F.array_remove(tags, ""))


def clean_profile(skills: Column) -> Column:
    """A profile's skills without nulls, stripped of U+0020 spaces, blanks and repeats dropped, case kept.

    A null skill list gives an empty array.
    """
    stripped = F.transform(F.filter(F.coalesce(skills, F.array().cast("array<string>")), lambda s: s.isNotNull()), lambda s: F.trim(s))
    return F.array_distinct(F.filter(stripped, lambda s: s != ""))
