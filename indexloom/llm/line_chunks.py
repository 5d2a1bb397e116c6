"""Line deduplication using content-defined chunking, implemented in pure Spark SQL.

Chunk boundaries are placed at the local minima of a rolling hash over consecutive line hashes
(winnowing; Schleimer et al., 2003). Every occurrence of a passage is therefore split at the same lines,
except at its edges, where boundaries depend on the surrounding lines. To cover those edges, sliding
windows of lines are also compared as chunks. Hashes only identify candidates; duplicates are confirmed
by comparing bytes.

The corpus is shuffled once. The remaining shuffles carry only chunk hashes and candidate chunk text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from indexloom.functions.columns import alias_columns
from indexloom.llm.rows import ROW_KEY, wrap_with_row_key, settle, unwrap_rows
from indexloom.operators.skew import join_salted, with_salt, aggregate_salted

BOUNDARY_SPACING = 2
MIN_LINES = 2
MIN_BYTES = 32


def _let(body: str, **values: str) -> str:
    """Build SQL that binds each value once, in order. Spark would re-evaluate an alias on every lambda call."""
    for name, value in reversed(values.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


# Access the text through the full row struct so both joins require the same columns and reuse one shuffle.
_LINES_OF_ROW = _let(r"split(document.text, '\n')", document="row")


def _text_between_sql(first: str, last: str) -> str:
    return rf"array_join(transform(sequence({first}, {last}), number -> lines[number]), '\n')"


def _rolling_hashes_sql(window: int) -> str:
    """Build SQL for a cyclic polynomial hash over each ``window`` of consecutive non-blank (``filled``) lines."""
    terms = (
        f"(shiftleft(filled[at + {shift}].hash, {shift}) | shiftrightunsigned(filled[at + {shift}].hash, {-shift % 64}))"
        for shift in range(window)
    )
    return f"transform(sequence(0, size(filled) - {window}), at -> {' ^ '.join(terms)})"


def _chunk_boundaries_sql(spacing: int, window: int) -> str:
    """Build SQL for chunk starts: the minimum-hash window in each run of ``spacing``, plus paragraph edges."""
    minima = f"""transform(sequence(0, greatest(last - {spacing - 1}, 0)), run -> array_min(
        transform(sequence(run, least(run + {spacing - 1}, last)), at -> struct(rolling[at] AS hash, at))).at)"""
    edges = f"""filter(sequence(0, last), at -> IF(at IN (0, last), true,
        filled[at].number > filled[at - 1].number + 1
        OR filled[at + {window}].number > filled[at + {window - 1}].number + 1))"""
    return _let(
        f"sort_array(array_union({minima}, {edges}))",
        rolling=_rolling_hashes_sql(window),
        last="size(rolling) - 1",
    )


def _encode_span_sql(start: str, end: str) -> str:
    """Build SQL that encodes a span of ``filled`` lines as one integer, since array_union is quadratic on structs."""
    return f"bigint({start}) * size(filled) + ({end})"


def _window_spans_sql(min_lines: int, min_bytes: int) -> str:
    """Build SQL for the spans of all sliding windows of ``min_lines`` non-blank lines.

    A window smaller than ``min_bytes`` is extended to that size once forwards and once backwards, so every
    sufficiently large passage is covered by windows fully contained in it.
    """

    def meets_min_bytes(start: str, end: str) -> str:
        content = _text_between_sql(f"filled[{start}].number", f"filled[{end}].number")
        return f"octet_length({content}) >= {min_bytes}"

    def find_first_index(start: str, stop: str, condition: str) -> str:
        return f"""aggregate(sequence({start}, {stop}), int(NULL),
            (found, edge) -> coalesce(found, IF({condition}, edge, NULL)), found -> coalesce(found, {start}))"""

    extended_end = find_first_index(
        "tail",
        f"least(tail + {min_bytes}, size(filled) - 1)",
        meets_min_bytes("head", "edge"),
    )
    extended_start = find_first_index(
        "head", f"greatest(head - {min_bytes}, 0)", meets_min_bytes("edge", "tail")
    )
    extended_spans = f"array({_encode_span_sql('head', extended_end)}, {_encode_span_sql(extended_start, 'tail')})"
    return f"""flatten(transform(sequence({min_lines - 1}, size(filled) - 1),
        (tail, head) -> IF({meets_min_bytes("head", "tail")}, array({_encode_span_sql("head", "tail")}), {extended_spans})))"""


def _chunks(spacing: int, min_lines: int, min_bytes: int) -> str:
    """Build SQL for the first line, last line, hash and byte size of each chunk and sliding window in a row."""
    non_blank_lines = r"""filter(
        transform(lines, (it, number) -> IF(btrim(it, ' \t\r') = '', NULL, struct(number, xxhash64(it) AS hash))),
        it -> it IS NOT NULL)"""
    chunk = _let(
        "struct(first_line, last_line, xxhash64(content) AS hash, octet_length(content) AS bytes)",
        first_line="filled[int(span DIV size(filled))].number",
        last_line="filled[int(span % size(filled))].number",
        content=_text_between_sql("first_line", "last_line"),
    )
    span = _encode_span_sql(
        "opening", f"greatest(get(boundaries, place + 1), opening + {min_lines}) - 1"
    )
    spans = _let(
        f"transform(boundaries, (opening, place) -> {span})",
        boundaries=_chunk_boundaries_sql(spacing, min_lines),
    )
    chunks = f"transform(array_union({spans}, {_window_spans_sql(min_lines, min_bytes)}), span -> {chunk})"
    return _let(
        f"IF(size(filled) < {min_lines}, NULL, {chunks})",
        lines=r"split(coalesce(row.text, ''), '\n')",
        filled=non_blank_lines,
    )


def _find_duplicate_candidates(
    documents: DataFrame, spacing: int, min_lines: int, min_bytes: int
) -> DataFrame:
    """Return the chunks whose hash occurs more than once."""
    chunks = documents.selectExpr(
        *ROW_KEY, f"inline({_chunks(spacing, min_lines, min_bytes)})"
    )
    chunks = with_salt(
        settle(chunks.filter(f"bytes >= {min_bytes}").drop("bytes")),
        *ROW_KEY,
        "first_line",
    )
    duplicate_hashes = aggregate_salted(chunks, "hash", copies="count(*)").filter(
        "copies > 1"
    )
    return join_salted(chunks, duplicate_hashes, "hash").select(
        *ROW_KEY, "first_line", "last_line"
    )


def _collect_spans_by_document(chunks: DataFrame, name: str) -> DataFrame:
    return chunks.groupBy(*ROW_KEY).agg(
        *alias_columns(**{name: "collect_set(struct(first_line, last_line))"})
    )


def _find_first_occurrences(documents: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the first chunk in each group of byte-identical candidates. Duplicates are pre-aggregated map-side."""
    content = (
        f"CAST({_text_between_sql('chunk.first_line', 'chunk.last_line')} AS BINARY)"
    )
    contents = _let(
        f"transform(nominated, chunk -> struct(chunk, {content} AS content))",
        lines=_LINES_OF_ROW,
    )
    return (
        documents.join(_collect_spans_by_document(candidates, "nominated"), ROW_KEY)
        .selectExpr(*ROW_KEY, f"inline({contents})")
        .groupBy("content")
        .agg(
            *alias_columns(
                original="min(struct(id, digest, chunk.first_line, chunk.last_line))"
            )
        )
        .select("original.*")
    )


def remove_repeated_chunks(
    docs: DataFrame,
    spacing: int = BOUNDARY_SPACING,
    min_lines: int = MIN_LINES,
    min_bytes: int = MIN_BYTES,
) -> DataFrame:
    """Remove passages from ``text`` that occur earlier in the corpus, ordered by id and then line number.

    A duplicate passage with at least ``min_lines`` non-blank lines and ``min_bytes`` bytes is removed in
    full, regardless of context. Smaller passages are kept, which by default includes single duplicate lines.
    A chunk starts at least every ``spacing`` non-blank lines; this setting does not affect the result. The
    first occurrence of a line is always kept.

    Returns all rows with an added ``removed_lines`` column of zero-based line numbers. Text with no lines
    removed, including null and empty text, is unchanged; text with all lines removed becomes empty. Rows
    with the same id and text are treated as one document and get the same result.
    """
    if spacing < 1 or min_lines < 1:
        raise ValueError("spacing and min_lines must be at least 1")
    documents = wrap_with_row_key(docs)
    candidates = settle(
        _find_duplicate_candidates(documents, spacing, min_lines, min_bytes)
    )
    duplicates = candidates.join(
        _find_first_occurrences(documents, candidates), candidates.columns, "left_anti"
    )
    removed_sql = "array_distinct(flatten(transform(sort_array(repeats), it -> sequence(it.first_line, it.last_line))))"
    deduplicated_sql = _let(
        r"array_join(transform(array_except(sequence(0, size(lines) - 1), removed), number -> lines[number]), '\n')",
        lines=_LINES_OF_ROW,
    )
    removals = _collect_spans_by_document(duplicates, "repeats").selectExpr(
        *ROW_KEY, f"{removed_sql} AS removed"
    )
    return unwrap_rows(
        documents.join(removals, ROW_KEY, "left"),
        text=f"IF(removed IS NULL, row.text, {deduplicated_sql})",
        removed_lines="coalesce(removed, array())",
    )
