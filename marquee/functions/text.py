"""Text, list and flag expressions for catalog preparation.

All of these are native Spark expressions (regular expressions, JSON
parsing and array lambdas), so they run inside the JVM on whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it: ASCII controls \t \n \v \f \r,
# the separators \x1c-\x1f, next-line \x85 and every Unicode space separator
# (Zs, Zl, Zp), which covers no-break space and the wide spaces.
WHITESPACE = "[\\t\\n\\x0B\\f\\r\\x{1C}-\\x{1F}\\x{85}\\p{Z}]"
# A markup tag is '<', one or more characters other than '>', then '>'.
TAG_OR_NUL = "<[^>]+>|\\x00"
# Values read as true and false by the adult flag.
TRUE_WORDS = ["true", "1", "yes"]
FALSE_WORDS = ["false", "0", "no"]
# Object keys that name a list item, in order of preference.
ITEM_NAME_KEYS = ["name", "english_name", "iso_639_1"]
NO_GENRES = "(no genres listed)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode spaces included)."""
    return F.regexp_replace(_col(c), f"^{WHITESPACE}+|{WHITESPACE}+$", "")


def clean_text(c: Column | str) -> Column:
    """Null to ''; NUL and <tags> to a space; white-space runs to one space; trimmed."""
    text = F.coalesce(_col(c).cast("string"), F.lit(""))
    text = F.regexp_replace(text, TAG_OR_NUL, " ")
    text = F.regexp_replace(text, f"{WHITESPACE}+", " ")
    return F.trim(text)


def clean_list(items: Column) -> Column:
    """Clean every item, drop empty ones and drop repeats ignoring case.

    The first spelling of an item and the order of first appearance stay.
    A null list becomes [].
    """
    cleaned = F.filter(F.transform(items, clean_text), lambda x: x != "")
    lowered = F.transform(cleaned, F.lower)
    deduped = F.filter(cleaned, lambda x, i: F.array_position(lowered, F.lower(x)) == i + 1)
    return F.coalesce(deduped, F.array().cast("array<string>"))


def _split_fallback(text: Column) -> Column:
    return (F.when(text.contains("|"), F.split(text, "\\|", -1))
            .when(text.contains(","), F.split(text, ",", -1))
            .otherwise(F.array(text)))


def _item_name(item: Column) -> Column:
    is_object = item.startswith("{") & item.endswith("}")
    picked = F.coalesce(*[F.nullif(F.get_json_object(item, f"$.{k}"), F.lit(""))
                          for k in ITEM_NAME_KEYS])
    return F.when(is_object, picked).otherwise(item)


def parse_list(c: Column | str) -> Column:
    """A list-like text field to a clean, deduplicated list of strings.

    Bracketed text is read as JSON, single quotes allowed (so Python-style
    literal lists parse too); a lone object is a one-item list. Object items
    give their first non-empty name key. Text that does not parse, or is not
    bracketed, splits on '|' if present, else on ',', else is one item.
    """
    text = strip(c)
    bracketed = text.startswith("[") | text.startswith("{")
    as_array = F.when(text.startswith("{"), F.concat(F.lit("["), text, F.lit("]"))).otherwise(text)
    parsed = F.from_json(as_array, "array<string>", {"allowSingleQuotes": "true"})
    from_json_items = F.transform(parsed, _item_name)
    items = (F.when(text.isNull() | (text == ""), F.array().cast("array<string>"))
             .when(bracketed & parsed.isNotNull(), from_json_items)
             .otherwise(_split_fallback(text)))
    return clean_list(items)


def parse_genres(c: Column | str) -> Column:
    """Pipe-joined genres to a clean list; '(no genres listed)' gives []."""
    text = clean_text(c)
    return F.when((text == "") | (text == NO_GENRES), F.array().cast("array<string>")) \
        .otherwise(clean_list(F.split(_col(c), "\\|", -1)))


def normalize_flag(c: Column | str) -> Column:
    """true/1/yes to 'Yes', false/0/no to 'No', anything else to ''."""
    v = F.lower(strip(_col(c).cast("string")))
    return (F.when(v.isin(*TRUE_WORDS), F.lit("Yes"))
            .when(v.isin(*FALSE_WORDS), F.lit("No"))
            .otherwise(F.lit("")))


def release_year(release_date: Column | str, title: Column | str) -> Column:
    """Leading four ASCII digits of the trimmed date, else a '(YYYY)' ending the title, else ''."""
    from_date = F.regexp_extract(F.coalesce(strip(release_date), F.lit("")), "^([0-9]{4})", 1)
    from_title = F.regexp_extract(clean_text(title), "\\(([0-9]{4})\\)$", 1)
    return F.coalesce(F.nullif(from_date, F.lit("")), F.nullif(from_title, F.lit("")), F.lit(""))


def join_list(c: Column | str, sep: str = ", ") -> Column:
    return F.array_join(F.coalesce(_col(c), F.array().cast("array<string>")), sep)
