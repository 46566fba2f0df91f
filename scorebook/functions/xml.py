"""Parsing and validation of XML response bodies with Spark's built-in parser."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorebook.functions.columns import let

# The root element of every valid response, and the child elements that hold the payload.
ROOT = "fantasy_content"
SECTION_TAGS = ("league", "team", "game")

BODY_ERROR_TYPES = ("empty", "malformed", "error_document")

# Schema field that captures child elements not matched by any other field.
_WILDCARD_COLUMN = "_other_elements"

_WHITE_SPACE = " \t\r\n\f\v"
_PARSER_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "wildcardColName": _WILDCARD_COLUMN,
    "valueTag": "_text",
    "nullValue": "",
    "ignoreNamespace": "true",
    "excludeAttribute": "true",
}

# Matches the prolog before the root: whitespace, declarations, comments and a DOCTYPE.
_PROLOG_PATTERN = (
    r"(?s)\A\x{FEFF}?(?:\s++|<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^\[>]*+(?:\[.*?\]\s*+)?>)*+"
)
# Matches the root tag, a section tag (capturing its name) and the start of its first child.
_STANDARD_START_PATTERN = (
    rf"\A(?:<\?xml[^<>]*+>)?\s*+<{ROOT}(?:\s[^<>]*+)?(?<!/)>\s*+<(\w++)>\s*+<\w"
)
_TEXT_AFTER_ROOT_PATTERN = rf"</{ROOT}\s*+>\s*+\S"
# Matches a declaration that violates the XML spec, which the parser does not strictly enforce.
_INVALID_DECLARATION_PATTERN = (
    r"""\A\x{FEFF}?<\?xml(?=\s)(?!\s+version\s*=\s*(["'])1\.\d+\1"""
    r"""(?:\s+encoding\s*=\s*(["'])[A-Za-z][\w.-]*\2)?"""
    r"""(?:\s+standalone\s*=\s*(["'])(?:yes|no)\3)?\s*\?>)"""
)
# Characters that XML forbids but the parser accepts.
_NONCHARACTERS = "\ufffe\uffff"
# Matches if every uppercase letter after the root tag is in text content: the next bracket is `<`.
_LOWERCASE_TAGS_PATTERN = (
    r"\A(?:<\?[^>]*+>\s*+)?+<[^>]*+>(?:[^A-Z]*+[A-Z][^<>]*+<)*+[^A-Z]*+\z"
)
_ELEMENT_FIELD_PATTERN = re.compile(r"\b([a-z]\w*) (?:string|struct|array|map)")


def strip_leading_whitespace(body: Column) -> Column:
    """Strip leading whitespace, which XML forbids before the declaration."""
    return F.ltrim(body, F.lit(_WHITE_SPACE))


def strip_prolog(body: Column) -> Column:
    """Strip the XML prolog so that the body starts at its root element."""
    return F.regexp_replace(strip_leading_whitespace(body), _PROLOG_PATTERN, "")


def parse_document(text: Column, schema: str = "_unread string") -> Column:
    """Parse the root's children using the DDL `schema`; by default only check the syntax.

    Element text is decoded and trimmed, and empty text becomes null. Malformed input never raises.
    """
    if names := sorted(set(_ELEMENT_FIELD_PATTERN.findall(schema))):
        text = _rename_case_mismatched_tags(text, names)
    return F.from_xml(text, f"{schema}, _corrupt string", _PARSER_OPTIONS)


def _rename_case_mismatched_tags(text: Column, names: list[str]) -> Column:
    """Rename elements that differ from one of the lowercase `names` only by case.

    XML is case-sensitive, but the parser would read `<Name>` as `<name>`. The first uppercase
    letter is appended three times to both opening and closing tags. CDATA and comments are skipped.
    """
    tag_pattern = (
        rf"/?+(?:[\w.-]++:)?+(?=[a-z_]*+([A-Z]))(?i:{'|'.join(names)})(?=[\s/>])"
    )
    markup_pattern = rf"(?s)<(?:{tag_pattern}|!\[CDATA\[.*?]]>|!--.*?-->)"
    renamed = F.regexp_replace(text, markup_pattern, "$0$1$1$1")
    return F.when(text.rlike(_LOWERCASE_TAGS_PATTERN), text).otherwise(renamed)


def is_parsed_successfully(parsed: Column) -> Column:
    """Check whether `parse_document` reached the end of the root element without an error."""
    return parsed.isNotNull() & parsed["_corrupt"].isNull()


def child_names(element: Column) -> Column:
    """Return the sorted child element names of an element parsed as a map."""
    return F.sort_array(F.array_remove(F.map_keys(element), "_text"))


def classify_document(text: Column, section: Column, already_parsed: Column) -> Column:
    """Classify a document as `empty`, `malformed`, `error_document` or `ok`.

    A document is ok if it has the expected root and a `section` element with child elements. The
    parser reports neither the root's name nor trailing content, so two regexes check both for
    bodies with the standard layout; only the rest are parsed again. The syntax check is skipped
    if `already_parsed` is true.
    """
    is_standard = (
        F.regexp_extract(text, _STANDARD_START_PATTERN, 1) == section
    ) & ~text.rlike(_TEXT_AFTER_ROOT_PATTERN)
    is_invalid = F.concat(F.substring_index(text, ">", 1), F.lit(">")).rlike(
        _INVALID_DECLARATION_PATTERN
    )
    for character in _NONCHARACTERS:
        is_invalid |= text.contains(character)
    return (
        F.when(text.isNull() | (text == ""), "empty")
        .when(is_invalid, "malformed")
        .when(
            ~already_parsed & ~is_parsed_successfully(parse_document(text)), "malformed"
        )
        .when(is_standard, "ok")
        .otherwise(_classify_wrapped_document(text, section))
    )


def _classify_wrapped_document(text: Column, section: Column) -> Column:
    """Classify a document by parsing it inside a wrapper that exposes its root as a child."""
    wrapped = F.concat(F.lit("<_top>"), strip_prolog(text), F.lit("</_top>"))
    wildcard = f"{_WILDCARD_COLUMN} array<string>"
    sections = ", ".join(f"{name} array<struct<{wildcard}>>" for name in SECTION_TAGS)
    parsed = parse_document(
        wrapped, f"{ROOT} array<struct<{sections}>>, {wildcard}, _text string"
    )

    def count(elements: Column) -> Column:
        return F.coalesce(F.array_size(elements), F.lit(0))

    def classify(doc: Column) -> Column:
        has_one_root = count(doc[ROOT]) + count(doc[_WILDCARD_COLUMN]) == 1
        root = F.get(doc[ROOT], 0)
        matches = F.coalesce(
            *(F.when(section == name, root[name]) for name in SECTION_TAGS)
        )
        has_content = F.exists(
            matches, lambda child: count(child[_WILDCARD_COLUMN]) > 0
        )
        return (
            F.when(
                ~is_parsed_successfully(doc) | doc["_text"].isNotNull() | ~has_one_root,
                "malformed",
            )
            .when(has_content, "ok")
            .otherwise("error_document")
        )

    return let(parsed, classify)
