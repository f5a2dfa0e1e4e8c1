"""Line-level feature extraction for plain-text transcripts."""

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

ROLES = ("system", "user", "assistant")

# Speaker labels that identify a role, in ROLES order.
_ROLE_LABELS = (
    "system sys instructions developer",
    "user human customer client visitor question q",
    "assistant ai bot chatbot agent model answer a",
)
_ROLE_BY_LABEL = {
    label: role for role, labels in enumerate(_ROLE_LABELS) for label in labels.split()
}
ROLE_LABELS = tuple(_ROLE_BY_LABEL)

# Weight of a role label relative to a speaker name when choosing a transcript's dominant marker style.
ROLE_LABEL_WEIGHT = 3

# Supported speaker marker styles: "## Ann", "**Ann:**", "[Ann]", "<Ann>" or "<|Ann|>", "Ann>" and "Ann:".
_LABEL_PATTERN = r"([^\W\d_][\w.'-]{0,19}(?: [\w.'-]{1,20})?)"
_MARKER_STYLES = (
    rf"#{{1,4}} {_LABEL_PATTERN}:?\s*$",
    rf"\*\*{_LABEL_PATTERN}(?::\*\*|\*\*:)",
    rf"\[{_LABEL_PATTERN}\]:?",
    rf"<\|?{_LABEL_PATTERN}\|?>",
    rf"{_LABEL_PATTERN}>",
    rf"{_LABEL_PATTERN}:",
)
_TIME_PATTERN = r"[\[(]?\d{1,2}:\d\d(?::\d\d)?[\])]? "
_MARKER = re.compile(
    rf" {{0,3}}(?:{_TIME_PATTERN})?(?:{'|'.join(_MARKER_STYLES)})(?:\s|$)"
)

# The speaker feature is either an index into ROLES or one of these values.
FIRST_NAME, SECOND_NAME, OTHER_NAME, STRAY_MARKER, NO_MARKER = range(
    len(ROLES), len(ROLES) + 5
)

_LENGTH_LIMITS = (0, 20, 60, 120, 240, 480)
_ENDINGS = ("?", ".", "!", ":")

# Cardinality of each feature: speaker, length bucket, last character, and whether the previous line is blank.
FEATURE_SIZES = (NO_MARKER + 1, len(_LENGTH_LIMITS) + 1, len(_ENDINGS) + 1, 2)


class Lines(NamedTuple):
    """A transcript's lines, with one row of ``features`` per line.

    ``marker_ends`` holds the end offset of each line's candidate speaker marker.
    """

    texts: list[str]
    marker_ends: list[int]
    features: np.ndarray
    opens_chat: bool


def observe(transcript: str | None, habits: dict | None = None) -> Lines:
    """Extract features for each line. A null or empty transcript yields no lines.

    For one part of a multipart chat, pass the chat profile as ``habits``. It holds the ``markers`` that determine
    roles, in order of first appearance, and ``opens_chat``, which is true for the first part.
    """
    lines, markers = _match_line_markers(transcript)
    marker_keys = list(map(_marker_key, markers))
    if habits is None:
        marker_counts = Counter(filter(None, marker_keys))
    else:
        marker_counts = {
            (marker["style"], marker["label"]): marker["count"]
            for marker in habits["markers"] or ()
        }
    marker_ends = [marker.end() if marker else 0 for marker in markers]
    features = [
        (
            speaker,
            bisect_left(_LENGTH_LIMITS, len(line) - end),
            _classify_ending(line),
            not prev_line.strip(),
        )
        for speaker, line, end, prev_line in zip(
            _classify_speakers(marker_keys, marker_counts),
            lines,
            marker_ends,
            ["", *lines],
        )
    ]
    is_first_part = habits is None or habits["opens_chat"]
    return Lines(
        lines,
        marker_ends,
        np.array(features, np.int8).reshape(-1, len(FEATURE_SIZES)),
        is_first_part,
    )


def count_markers(transcript: str | None) -> list[tuple[int, str, int]]:
    """Return ``(style, label, count)`` for each distinct marker, in order of first appearance."""
    _, markers = _match_line_markers(transcript)
    return [
        (*key, count)
        for key, count in Counter(filter(None, map(_marker_key, markers))).items()
    ]


def _match_line_markers(
    transcript: str | None,
) -> tuple[list[str], list[re.Match | None]]:
    lines = transcript.replace("\r\n", "\n").split("\n") if transcript else []
    markers, in_code_block = [], False
    for line in lines:
        markers.append(None if in_code_block else _MARKER.match(line))
        in_code_block ^= line.count("```") % 2 == 1
    if in_code_block:
        # An unclosed code fence must not suppress markers in the rest of the conversation.
        markers = list(map(_MARKER.match, lines))
    return lines, markers


def _marker_key(marker: re.Match | None) -> tuple[int, str] | None:
    return (marker.lastindex, marker[marker.lastindex].lower()) if marker else None


def _classify_ending(line: str) -> int:
    last_char = line.rstrip()[-1:]
    return _ENDINGS.index(last_char) if last_char in _ENDINGS else len(_ENDINGS)


def _classify_speakers(
    marker_keys: list[tuple[int, str] | None],
    marker_counts: Mapping[tuple[int, str], int],
) -> list[int]:
    """Classify each line's speaker using the chat's dominant marker style and most frequent speaker names."""
    style_weights: Counter[int] = Counter()
    for (style, label), count in marker_counts.items():
        style_weights[style] += count * (
            ROLE_LABEL_WEIGHT if label in _ROLE_BY_LABEL else 1
        )
    dominant_style = max(style_weights, key=style_weights.get, default=None)

    speakers = {
        (style, label): (
            _ROLE_BY_LABEL.get(label, OTHER_NAME)
            if style == dominant_style
            else STRAY_MARKER
        )
        for style, label in {*marker_counts, *filter(None, marker_keys)}
    }
    # If the user or assistant has no role label, fall back to the most frequent names, in order of first appearance.
    slot_by_role = {
        ROLES.index("user"): FIRST_NAME,
        ROLES.index("assistant"): SECOND_NAME,
    }
    free_slots = [
        slot for role, slot in slot_by_role.items() if role not in speakers.values()
    ]
    name_keys = [key for key in marker_counts if speakers[key] == OTHER_NAME]
    top_name_keys = sorted(name_keys, key=marker_counts.get, reverse=True)[
        : len(free_slots)
    ]
    speakers.update(zip((key for key in name_keys if key in top_name_keys), free_slots))
    return [speakers.get(key, NO_MARKER) for key in marker_keys]
