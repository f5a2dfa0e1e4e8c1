"""Parses plain-text chat transcripts into turns with a hidden Markov model (HMM) and renders them as ChatML.

A line's hidden state is its role and whether it starts or continues a turn. The observations are an optional speaker
marker and a few line features. Viterbi decoding combines them with the transition probabilities to distinguish
"Note: ..." inside an answer from a new speaker, and to assign roles to speakers identified only by name.

Each transcript is one row with a ``text`` column. Parsing needs no shuffle, and training shuffles only counts.
Chats too long for one row can be split into parts; :func:`with_chat_profile` keeps roles consistent across them.
Invalid UTF-8 bytes are replaced with U+FFFD.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    desc,
    lit,
    make_valid_utf8,
    min_by,
    posexplode,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from tickloom.llm.batches import split_by_bytes, start_offsets
from tickloom.llm.joins import salted_join, find_duplicate_keys, with_bloom_filter_flag
from tickloom.llm.transcript_lines import (
    FEATURE_SIZES,
    FIRST_NAME,
    NO_MARKER,
    OTHER_NAME,
    ROLE_LABEL_WEIGHT,
    ROLE_LABELS,
    ROLES,
    SECOND_NAME,
    STRAY_MARKER,
    Lines,
    count_markers,
    observe,
)
from tickloom.llm.viterbi import viterbi_decode
from tickloom.plans.workspace import materialize_parquet

# State 2 * r starts a turn of role r and state 2 * r + 1 continues it.
_NUM_STATES = 2 * len(ROLES)

# The count matrix has one row per state. Its column groups are initial, transition and per-feature emission counts.
_SECTION_OFFSETS = np.cumsum([1, _NUM_STATES, *FEATURE_SIZES])

_CHAT_PROFILE_SCHEMA = "struct<markers: array<struct<style: int, label: string, count: long>>, opens_chat: boolean>"

_BYTES_AT_ONCE = 4 * 2**20


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log-probabilities: initial state (``opening``), ``transitions[from, to]`` and per-feature ``emissions``."""

    opening: np.ndarray
    transitions: np.ndarray
    emissions: Sequence[np.ndarray]

    @classmethod
    def from_counts(cls, counts: np.ndarray | int = 0) -> "TranscriptModel":
        """Build a model from ``counts`` smoothed with prior pseudocounts. The prior alone gives a usable model."""
        initial, *tables = np.split(
            counts + _prior_counts(), _SECTION_OFFSETS[:-1], axis=1
        )
        with np.errstate(divide="ignore"):
            transitions, *emissions = (
                np.log(table / table.sum(axis=1, keepdims=True)) for table in tables
            )
            return cls(np.log(initial[:, 0] / initial.sum()), transitions, emissions)

    def decode(self, transcripts: Sequence[Lines]) -> list[np.ndarray]:
        """Return the most likely state sequence for each transcript, with one state per line."""
        features = np.concatenate([lines.features for lines in transcripts])
        lengths = np.array([len(lines.texts) for lines in transcripts])
        scores = sum(
            table.T[values] for table, values in zip(self.emissions, features.T)
        )
        # Apply initial probabilities only to a chat's first part, since later parts may start with any role.
        is_first_part = np.array([lines.opens_chat for lines in transcripts]) & (
            lengths > 0
        )
        scores[start_offsets(lengths)[is_first_part]] += self.opening
        turn_start_mask = np.tile([0, -np.inf], len(ROLES))
        states = viterbi_decode(
            scores, lengths, turn_start_mask, self.transitions, np.zeros(_NUM_STATES)
        )
        return np.split(states, np.cumsum(lengths)[:-1])


def with_chat_profile(
    parts: DataFrame, chat_id_col: str, part_no_col: str
) -> DataFrame:
    """Add a chat profile column, ``habits``, that keeps speaker roles consistent across the parts of a chat.

    Parts must be split at turn boundaries. The marker style and speaker name order are computed once per
    ``chat_id_col`` value, with parts ordered by ``part_no_col``. Null IDs are grouped like any other value.
    Single-part chats need no profile and get null.
    """
    keyed_parts = parts.drop("habits").withColumn("chat_key", struct(chat_id_col))
    multipart_chats = find_duplicate_keys(
        keyed_parts, ["chat_key"], F.min(struct(part_no_col)).alias("first_part")
    )
    flagged = with_bloom_filter_flag(
        keyed_parts, multipart_chats, ["chat_key"], "may_be_divided"
    )
    columns = parts.drop("habits").columns
    candidates = flagged.filter("may_be_divided").select(
        "chat_key", struct(part_no_col).alias("part_key"), struct(*columns).alias("row")
    )
    profiles = materialize_parquet(
        multipart_chats.join(_select_role_markers(candidates), "chat_key", "left"),
        "habits",
    )

    is_first_part = (col("part_key") == col("first_part")).alias("opens_chat")
    profile = when(
        col("group_size").isNotNull(), struct("markers", is_first_part)
    ).alias("habits")
    joined = salted_join(candidates, profiles, ["chat_key"], "part_key", "left").select(
        "row.*", profile
    )
    return joined.unionByName(
        flagged.filter(~col("may_be_divided")).select(*columns),
        allowMissingColumns=True,
    )


def fit_transcript_model(
    labeled: DataFrame, habits: Column | None = None
) -> TranscriptModel:
    """Fit the HMM by aggregating state and feature counts over the ``labeled`` transcripts.

    Each row needs ``text`` and ``openings``, an array with each turn's zero-based ``line_no`` and ``role``.
    Transcripts are skipped if no turn starts at line 0, or if any turn has a null or invalid role or line number.
    Rows are not deduplicated. Multipart chats require the ``habits`` column from :func:`with_chat_profile`.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((_NUM_STATES, _SECTION_OFFSETS[-1]), np.int64)
        for batch in batches:
            for text, turn_starts, profile in zip(
                batch["text"], batch["openings"], batch["habits"]
            ):
                _add_counts(
                    counts,
                    observe(text.as_py(), profile.as_py()),
                    turn_starts.as_py() or [],
                )
        states, events = np.nonzero(counts)
        yield pa.record_batch(
            {"state": states, "event": events, "count": counts[states, events]}
        )

    examples = labeled.select(
        make_valid_utf8("text").alias("text"),
        "openings",
        _profile_or_null(habits).alias("habits"),
    )
    partial_counts = examples.mapInArrow(
        count_partition, "state long, event long, count long"
    )
    totals = np.zeros((_NUM_STATES, _SECTION_OFFSETS[-1]))
    for state, event, total in (
        partial_counts.groupBy("state", "event").sum("count").collect()
    ):
        totals[state, event] = total
    return TranscriptModel.from_counts(totals)


def parse_turns(
    text: Column, model: TranscriptModel, habits: Column | None = None
) -> Column:
    """Parse ``text`` into an array of (``role``, ``content``) turns, stripping markers and surrounding whitespace."""

    @arrow_udf("array<struct<role: string, content: string>>")
    def parse_udf(texts: pa.Array, profiles: pa.Array) -> pa.Array:
        turns = []
        for chunk in split_by_bytes(texts, _BYTES_AT_ONCE):
            stripped = (text and text.strip() for text in texts[chunk].to_pylist())
            transcripts = list(map(observe, stripped, profiles[chunk].to_pylist()))
            turns += map(_split_turns, transcripts, model.decode(transcripts))
        return pa.array(
            turns, pa.list_(pa.struct({"role": pa.string(), "content": pa.string()}))
        )

    return parse_udf(make_valid_utf8(text), _profile_or_null(habits))


def render_turns(turns: Column) -> Column:
    """Render ``turns`` as ChatML, escaping both control tokens in the content to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        content = regexp_replace(
            turn["content"], r"<\|(im_start|im_end)\|>", "<| $1 |>"
        )
        return concat(
            lit("<|im_start|>"), turn["role"], lit("\n"), content, lit("<|im_end|>\n")
        )

    return array_join(transform(turns, render_turn), "")


def format_chats(
    transcripts: DataFrame,
    model: TranscriptModel | None = None,
    habits: Column | None = None,
) -> DataFrame:
    """Add the parsed ``turns`` and rendered ``chat`` columns, replacing any existing columns with those names.

    A null or blank transcript yields no turns and an empty chat. Text before the first marker, or with no markers,
    becomes a turn with the most likely role, so no content is lost. Multipart chats require the ``habits`` column
    from :func:`with_chat_profile`.
    """
    parsed = transcripts.withColumn(
        "turns",
        parse_turns(col("text"), model or TranscriptModel.from_counts(), habits),
    )
    return parsed.withColumn("chat", render_turns(col("turns")))


def _profile_or_null(habits: Column | None) -> Column:
    return lit(None).cast(_CHAT_PROFILE_SCHEMA) if habits is None else habits


def _select_role_markers(parts: DataFrame) -> DataFrame:
    """Return each chat's ``markers``: the role labels and two most frequent names in its dominant style.

    Markers are ordered by first appearance. No other name can map to the user or assistant, so the list size is
    bounded regardless of the number of speakers.
    """

    @arrow_udf("array<struct<style: int, label: string, count: long>>")
    def count_markers_udf(texts: pa.Array) -> pa.Array:
        marker_type = pa.struct(
            {"style": pa.int32(), "label": pa.string(), "count": pa.int64()}
        )
        return pa.array(
            [count_markers((text.as_py() or "").strip()) for text in texts],
            pa.list_(marker_type),
        )

    part_markers = parts.select(
        "chat_key",
        "part_key",
        posexplode(count_markers_udf(make_valid_utf8("row.text"))),
    )
    agg_exprs = F.sum("col.count").alias("count"), F.min(
        struct("part_key", "pos")
    ).alias("first")
    marker_counts = materialize_parquet(
        part_markers.groupBy("chat_key", "col.style", "col.label").agg(*agg_exprs),
        "markers",
    )

    is_role = col("label").isin(*ROLE_LABELS)
    weight = F.sum(col("count") * when(is_role, ROLE_LABEL_WEIGHT).otherwise(1))
    style_ranks = marker_counts.groupBy("chat_key", "style").agg(
        struct(-weight, F.min("first")).alias("rank")
    )
    dominant_styles = style_ranks.groupBy("chat_key").agg(
        min_by("style", "rank").alias("style")
    )

    rank = row_number().over(
        Window.partitionBy("chat_key", "style").orderBy(desc("count"), "first")
    )
    top_names = (
        marker_counts.filter(~is_role)
        .withColumn("rank", rank)
        .filter(col("rank") <= 2)
        .drop("rank")
    )
    sorted_markers = sort_array(
        collect_list(struct("first", struct("style", "label", "count").alias("marker")))
    )
    role_markers = (
        marker_counts.filter(is_role)
        .union(top_names)
        .join(dominant_styles, ["chat_key", "style"])
    )
    return role_markers.groupBy("chat_key").agg(
        sorted_markers["marker"].alias("markers")
    )


def _prior_counts() -> np.ndarray:
    counts = np.full((_NUM_STATES, _SECTION_OFFSETS[-1]), 5.0)
    initial, transitions, speakers, *_ = np.split(counts, _SECTION_OFFSETS[:-1], axis=1)
    initial[0::2, 0], initial[1::2, 0] = (2, 6, 1), 0
    # Any role can start the next turn, but only the current role can continue a turn.
    transitions[:, 0::2] = np.repeat(
        [[0.1, 4, 0.5], [0.1, 0.5, 4], [0.1, 4, 0.5]], 2, axis=0
    )
    transitions[:, 1::2] = np.repeat(5 * np.eye(len(ROLES)), 2, axis=0)

    speakers[:] = 0.01
    speakers[0::2, : len(ROLES)] += 10 * np.eye(len(ROLES))
    speakers[2 * ROLES.index("user"), FIRST_NAME] = speakers[
        2 * ROLES.index("assistant"), SECOND_NAME
    ] = 3
    speakers[1::2, [OTHER_NAME, STRAY_MARKER, NO_MARKER]] = 0.5, 0.5, 20
    return counts


def _add_counts(
    counts: np.ndarray, lines: Lines, turn_starts: list[dict | None]
) -> None:
    roles = {
        (turn or {}).get("line_no"): (turn or {}).get("role") for turn in turn_starts
    }
    if (
        0 not in roles
        or not roles.keys() <= set(range(len(lines.texts)))
        or not set(roles.values()) <= set(ROLES)
    ):
        return
    states = []
    for line_no in range(len(lines.texts)):
        states.append(
            2 * ROLES.index(roles[line_no]) if line_no in roles else states[-1] | 1
        )
    states = np.array(states)
    counts[states[0], 0] += 1
    np.add.at(counts, (states[:-1], _SECTION_OFFSETS[0] + states[1:]), 1)
    np.add.at(counts, (states[:, None], _SECTION_OFFSETS[1:-1] + lines.features), 1)


def _split_turns(lines: Lines, states: np.ndarray) -> list[tuple[str, str]]:
    turn_ranges = pairwise([*np.flatnonzero(states % 2 == 0), len(states)])
    return [
        (
            ROLES[states[start] // 2],
            "\n".join(lines.texts[start:stop])[lines.marker_ends[start] :].strip(),
        )
        for start, stop in turn_ranges
    ]
