"""Profile and flatten the XML element paths and values in response bodies of any structure.

A fixed schema cannot describe unknown paths, so bodies are traversed in Python.
"""

import re
from collections import Counter
from collections.abc import Iterator
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.xml import strip_prolog
from scorebook.operators.responses import is_ok, validate_bodies, with_attempt_verdict
from scorebook.operators.rows import fits_broadcast
from scorebook.sources.folders import materialize
from scorebook.sources.schemas import RESOURCES

_LEAVES_SPARK_TYPE = (
    "array<struct<path string, occurrences bigint, empty_occurrences bigint>>"
)
_LEAVES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "path": pa.string(),
            "occurrences": pa.int64(),
            "empty_occurrences": pa.int64(),
        }
    )
)
_FIELDS_SPARK_TYPE = (
    "array<struct<record_pos int, field string, field_pos int, value string>>"
)
_FIELDS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "record_pos": pa.int32(),
            "field": pa.utf8(),
            "field_pos": pa.int32(),
            "value": pa.utf8(),
        }
    )
)

# Matches an end tag, start tag, CDATA, comment or processing instruction, plus any trailing text.
_MARKUP_PATTERN = re.compile(
    r"""<(?:/([^ \t\n>]+)[^>]*>|([^!? \t\n/>]+)(?:"[^"]*"|'[^']*'|[^"'/>])*(/?)>"""
    r"|!\[CDATA\[(.*?)]]>|!--.*?-->|\?.*?\?>)([^<]*)",
    re.DOTALL,
)
_XML_REFERENCE_PATTERN = re.compile(
    r"&(?:#x([0-9a-fA-F]+)|#([0-9]+)|(amp|apos|gt|lt|quot));"
)
# Predefined XML entities.
_ENTITIES = {"amp": "&", "apos": "'", "gt": ">", "lt": "<", "quot": '"'}


def profile_fields(responses: DataFrame) -> DataFrame:
    """Count total and empty occurrences per resource and leaf path in the ok responses.

    Bodies are parsed map-side, so only their small summaries are shuffled.
    """
    count_leaves_udf = F.arrow_udf(_count_leaves, _LEAVES_SPARK_TYPE)
    summaries = (
        _get_valid_documents(responses)
        .select("response_id", "resource", count_leaves_udf("document").alias("leaves"))
        .dropDuplicates(["response_id"])
    )
    return (
        summaries.select("resource", F.inline("leaves"))
        .groupBy("resource", "path")
        .agg(
            F.count("*").alias("responses"),
            F.sum("occurrences").alias("occurrences"),
            F.sum("empty_occurrences").alias("empty_occurrences"),
            F.max("occurrences").alias("max_per_response"),
        )
    )


def flatten_record_fields(responses: DataFrame) -> DataFrame:
    """Flatten the ok responses to one row per leaf of each record, such as a team or a pick.

    `record_pos` is the record's index in its response, `field` is the leaf's path relative to the
    record, and `field_pos` is the leaf's index among the record's leaves with that path.
    """
    list_fields_udf = F.arrow_udf(_list_fields, _FIELDS_SPARK_TYPE)
    request_cols = ["response_id", "resource", "league_key", "week", "team_key"]
    # Inline the UDF directly: on an array column, Spark infers a size filter that reparses bodies.
    fields = F.inline(list_fields_udf("resource", "document"))
    return _get_valid_documents(_deduplicate_responses(responses)).select(
        *request_cols, fields
    )


def _deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate by id, shuffling only the duplicates if they are few. Runs a job on the ids."""
    id_counts = responses.groupBy(F.col("response_id").alias("_copied")).count()
    duplicate_ids = materialize(id_counts.where("count > 1").drop("count"), "copied")
    if not fits_broadcast(duplicate_ids):
        return responses.dropDuplicates(["response_id"])
    same_id = F.col("response_id").eqNullSafe(F.col("_copied"))
    unique, duplicates = (
        responses.join(F.broadcast(duplicate_ids), same_id, how)
        for how in ("anti", "semi")
    )
    return unique.unionByName(duplicates.dropDuplicates(["response_id"]))


def _get_valid_documents(responses: DataFrame) -> DataFrame:
    ok_responses = validate_bodies(with_attempt_verdict(responses)).where(is_ok())
    return ok_responses.withColumn("document", strip_prolog(F.col("body")))


def _count_leaves(documents: pa.Array) -> pa.Array:
    def summarize(document: str) -> list[tuple[str, int, int]]:
        leaves = list(_iter_leaves(_parse_xml(document)))
        empty_counts = Counter(path for path, value in leaves if value is None)
        path_counts = Counter(path for path, _ in leaves)
        return [
            (path, count, empty_counts[path]) for path, count in path_counts.items()
        ]

    return pa.array(
        [summarize(document.as_py()) for document in documents], _LEAVES_ARROW_TYPE
    )


def _list_fields(resources: pa.Array, documents: pa.Array) -> pa.Array:
    def iter_fields(resource: str, document: str) -> Iterator[tuple]:
        records = [_parse_xml(document)]
        for tag in RESOURCES[resource].record_path:
            records = [
                child for parent in records for child in parent if _name(child) == tag
            ]
        for record_pos, record in enumerate(records):
            last_positions = {}
            for field, value in _iter_leaves(record):
                last_positions[field] = field_pos = last_positions.get(field, -1) + 1
                yield record_pos, field, field_pos, value

    # Convert lazily so that only one document at a time is held as Python objects.
    field_lists = (
        list(iter_fields(name.as_py(), text.as_py()))
        for name, text in zip(resources, documents)
    )
    return pa.concat_arrays(
        [pa.array([fields], _FIELDS_ARROW_TYPE) for fields in field_lists]
    )


def _parse_xml(document: str) -> Element:
    """Parse an already validated document into an element tree.

    Expat is fast but applies its own well-formedness rules. Fall back to the regex parser if it
    rejects a name or character that passed validation, or if a DOCTYPE may define custom entities.
    """
    if "<!DOCTYPE" in document:
        return _parse_xml_with_regex(document)
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler = builder.data
    try:
        parser.Parse(document, True)
    except expat.ExpatError:
        return _parse_xml_with_regex(document)
    return builder.close()


def _parse_xml_with_regex(document: str) -> Element:
    builder = TreeBuilder()
    normalized = document.replace("\r\n", "\n").replace("\r", "\n")
    for end_tag, start_tag, self_closing, cdata, text in _MARKUP_PATTERN.findall(
        normalized
    ):
        if start_tag:
            builder.start(start_tag, {})
        if end_tag or self_closing:
            builder.end(end_tag or start_tag)
        builder.data(
            cdata
            + (
                _XML_REFERENCE_PATTERN.sub(_decode_xml_reference, text)
                if "&" in text
                else text
            )
        )
    return builder.close()


def _decode_xml_reference(reference: re.Match) -> str:
    hex_code, decimal_code, entity = reference.groups()
    return (
        _ENTITIES[entity]
        if entity
        else chr(int(hex_code, 16) if hex_code else int(decimal_code))
    )


def _name(element: Element) -> str:
    return element.tag.rpartition(":")[2]


def _iter_leaves(root: Element) -> Iterator[tuple[str, str | None]]:
    """Yield the path and trimmed text of each leaf element under `root`, in document order."""
    stack = [("", iter(root))]
    while stack:
        prefix, children = stack[-1]
        for element in children:
            path = prefix + (_name(element) if ":" in element.tag else element.tag)
            if len(element):
                stack.append((path + "/", iter(element)))
                break
            yield path, (element.text or "").strip(" \t\r\n") or None
        else:
            stack.pop()
