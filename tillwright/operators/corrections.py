"""Apply corrections to saved JSON reports.

Spark joins documents to their patches and validates the unmatched ones. No built-in expression can merge JSON to
arbitrary depth, so that step runs in Python on Arrow batches, using explicit stacks instead of recursion.
"""

import json
import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema

from tillwright.functions.variants import with_json_object

_JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[^][{}:," \t\r\n]+|[^ \t\r\n]'
_MERGE_RESULT_SCHEMA = pa.schema(
    {"merged": pa.string(), "has_saved": pa.bool_(), "has_patch": pa.bool_()}
)
_LEAF_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "path": pa.list_(pa.string()),
        "kind": pa.string(),
        "value": pa.string(),
        "size": pa.int32(),
    }
)


class _RawNumber(NamedTuple):
    """A JSON number stored as its source text so that merging preserves its exact digits."""

    text: str


_JSON_TYPE_NAMES = {
    str: "string",
    _RawNumber: "number",
    bool: "boolean",
    type(None): "null",
    list: "list",
    dict: "object",
}


def merge_documents(
    saved: DataFrame, patches: DataFrame, levels: float = math.inf
) -> DataFrame:
    """Deep-merge each patch into the saved document with the same ``file_name``, returning ``file_name`` and ``body``.

    Objects are merged by key; any other patch value, including null or a list, replaces the saved value.
    Unmatched documents pass through unchanged. A body that is not a JSON object is treated as missing and returned
    in ``unreadable_saved`` or ``unreadable_patch``; if neither side is valid, ``body`` is null.
    ``has_saved`` and ``has_patch`` indicate which sides were valid. Set ``levels`` to the maximum nesting depth the
    caller needs; deeper lists and objects may then be replaced with null in ``body``.
    """
    left = saved.selectExpr("file_name", "body AS saved")
    right = patches.selectExpr("file_name", "body AS patch")
    unmatched_body = (
        "IF(saved IS NULL OR patch IS NULL, coalesce(saved, patch), NULL) AS single"
    )
    joined = with_json_object(
        left.join(right, "file_name", "full").selectExpr("*", unmatched_body),
        "single",
        "parsed",
    )
    # Send the UDF only matched pairs and unmatched bodies that Spark rejected, which may just exceed its depth limit.
    udf_inputs = [
        f"IF(parsed IS NULL, {side}, NULL) AS open_{side}"
        for side in ("saved", "patch")
    ]
    merge_udf = arrow_udf(
        lambda a, b: _merge_json_pairs(a, b, levels),
        from_arrow_schema(_MERGE_RESULT_SCHEMA),
    ).asNondeterministic()
    validated = joined.selectExpr(
        "file_name", "saved", "patch", "parsed IS NOT NULL AS sound", *udf_inputs
    )
    merged = validated.withColumn(
        "verdict", merge_udf("open_saved", "open_patch")
    ).selectExpr(
        "*",
        *(
            f"IF(sound, {side} IS NOT NULL, verdict.has_{side}) AS has_{side}"
            for side in ("saved", "patch")
        ),
    )
    return merged.selectExpr(
        "file_name",
        "coalesce(verdict.merged, CASE WHEN has_saved THEN saved WHEN has_patch THEN patch END) AS body",
        *(
            f"IF(has_{side}, NULL, {side}) AS unreadable_{side}"
            for side in ("saved", "patch")
        ),
        "has_saved",
        "has_patch",
    )


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Return one row per JSON leaf, with its ``path``, ``kind``, and string ``value`` or list ``size``.

    A leaf is any value other than a non-empty object.
    """
    return documents.select("file_name", "body").mapInArrow(
        _flatten_json_batches, from_arrow_schema(_LEAF_SCHEMA)
    )


def _merge_json_pairs(
    saved_texts: pa.Array, patch_texts: pa.Array, levels: float
) -> pa.Array:
    results = []
    for saved, patch in zip(
        map(_parse_json_object, saved_texts.to_pylist()),
        map(_parse_json_object, patch_texts.to_pylist()),
    ):
        needs_rewrite = saved is not None and (patch is not None or levels < math.inf)
        merged = (
            _serialize_json(_deep_merge(saved, patch or {}), levels)
            if needs_rewrite
            else None
        )
        results.append((merged, saved is not None, patch is not None))
    return pa.array(results, pa.struct(_MERGE_RESULT_SCHEMA))


def _deep_merge(saved: dict, patch: dict) -> dict:
    stack = [(saved, patch)]
    while stack:
        target, updates = stack.pop()
        for key, value in updates.items():
            if isinstance(value, dict) and isinstance(target.get(key), dict):
                stack.append((target[key], value))
            else:
                target[key] = value
    return saved


def _flatten_json_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        files = zip(batch["file_name"].to_pylist(), batch["body"].to_pylist())
        leaves = [
            (name, *leaf)
            for name, body in files
            for leaf in _leaves(_parse_json_object(body) or {})
        ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(leaves, pa.struct(_LEAF_SCHEMA))
        )


def _leaves(document: dict) -> Iterator[tuple]:
    path = []
    stack = [(0, *member) for member in document.items()]
    while stack:
        depth, key, value = stack.pop()
        path[depth:], kind = [_replace_lone_surrogates(key)], _JSON_TYPE_NAMES[
            type(value)
        ]
        if kind == "object" and value:
            stack.extend((depth + 1, *member) for member in value.items())
        else:
            yield [*path], kind, (
                _replace_lone_surrogates(value) if kind == "string" else None
            ), (len(value) if kind == "list" else None)


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with ``?``, as Spark does. JSON escapes allow them, but UTF-8 cannot encode them."""
    return text if text.isascii() else text.encode(errors="replace").decode()


def _parse_json_object(text: str | None) -> dict | None:
    if text is None:
        return None
    try:
        try:
            document = _parse_json(text)
        except RecursionError:
            document = _parse_json_iteratively(text)
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def _parse_json(text: str) -> object:
    return json.loads(
        text,
        parse_int=_RawNumber,
        parse_float=_RawNumber,
        parse_constant=_reject_json_constant,
    )


def _parse_json_iteratively(text: str) -> object:
    """Parse each list or object at its closing bracket, using integer placeholders for already parsed values."""
    values, stack = [], [[]]

    def parse_tokens(tokens: list[str]) -> object:
        return json.loads(" ".join(tokens), parse_int=lambda index: values[int(index)])

    for token in re.findall(_JSON_TOKEN_PATTERN, text, re.DOTALL):
        if token in ("{", "["):
            stack.append([token])
        elif token[0] in '":,':
            stack[-1].append(token)
        else:
            is_closing = token in ("}", "]") and len(stack) > 1
            values.append(
                parse_tokens([*stack.pop(), token])
                if is_closing
                else _parse_json(token)
            )
            stack[-1].append(str(len(values) - 1))
    return parse_tokens(stack[-1])


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _serialize_json(document: dict, levels: float) -> str:
    """Serialize a document iteratively, replacing lists and objects deeper than ``levels`` with null.

    Each stack entry holds the closing bracket and the remaining enumerated members of an open list or object.
    """
    parts = []
    stack = [("", enumerate([("", document)]))]
    while stack:
        closing_bracket, members = stack[-1]
        index, (token, value) = next(members, (None, (closing_bracket, None)))
        parts.append(f",{token}" if index else token)
        if index is None:
            stack.pop()
        elif not isinstance(value, dict | list):
            parts.append(
                value.text if isinstance(value, _RawNumber) else json.dumps(value)
            )
        elif len(stack) > levels:
            parts.append("null")
        elif isinstance(value, dict):
            parts.append("{")
            stack.append(
                (
                    "}",
                    enumerate(
                        [
                            (f"{json.dumps(key)}:", member)
                            for key, member in value.items()
                        ]
                    ),
                )
            )
        else:
            parts.append("[")
            stack.append(("]", enumerate([("", item) for item in value])))
    return "".join(parts)
