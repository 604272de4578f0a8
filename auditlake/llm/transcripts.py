"""Parse chat transcripts in common formats into turns and render them in a canonical format.

Speaker markers are unreliable: they can be missing, use names that do not identify a role, or be quoted
inside a turn. Turns are therefore segmented with a hidden Markov model (HMM). Each line has a few observed
features and a hidden state that encodes its role and whether it starts a turn. Viterbi decoding finds the
most likely state sequence for the whole transcript.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from auditlake.llm.batches import Texts, make_chunked_udf, add_package_to_worker_path

ROLES = ("system", "user", "assistant")

# Speaker names recognized as aliases for each role.
ROLE_NAMES = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "customer", "question", "q", "prompt", "instruction"),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "agent",
        "model",
        "answer",
        "a",
        "response",
    ),
}

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_SPEAKER_NAME_PATTERN = r"[^\W\d_][\w']{0,19}(?: \w{1,20})?"
_TURN_MARKER_PATTERN = re.compile(
    rf"<\|im_start\|>(?P<canonical>{_SPEAKER_NAME_PATTERN})$|<\|(?!im_)(?P<token>{_SPEAKER_NAME_PATTERN})\|> ?|\#{{1,4}} (?P<heading>{_SPEAKER_NAME_PATTERN})(?:: ?|$)"
    rf"|\*\*(?P<bold>{_SPEAKER_NAME_PATTERN})(?::\*\*|\*\*:) ?|\[(?P<bracket>{_SPEAKER_NAME_PATTERN})\]:? ?|<(?P<angle>{_SPEAKER_NAME_PATTERN})> ?"
    rf"|\[?\d\d?:\d\d(?::\d\d)?\]? (?P<timed>{_SPEAKER_NAME_PATTERN}):(?: |$)|(?P<plain>{_SPEAKER_NAME_PATTERN}):(?: |$)"
)
_ROLE_INDEX_BY_NAME = {
    name: index for index, role in enumerate(ROLES) for name in ROLE_NAMES[role]
}

# State r starts a turn for role r; state 3 + r continues it. Transition row 6 is the initial distribution.
_STATES = 2 * len(ROLES)

# Line features. Marker values: a known role (0-2); the first, second or any later unknown name (3-5);
# out of place, e.g. inside a code block or not in the transcript's dominant style (6); or absent (7).
_FIRST_NAME, _OUT_OF_PLACE, _NO_MARKER = 3, 6, 7
_FEATURE_SIZES = {"marker": 8, "line_before": 5, "ending": 4, "length": 6}
_FEATURE_OFFSETS = np.cumsum([0, *_FEATURE_SIZES.values()])


def _prior_counts() -> np.ndarray:
    """Return the prior pseudocounts, one row per state: transition counts followed by emission counts."""
    transitions = [
        [0.1, 6, 0.3, 4, 0, 0],
        [0.1, 0.2, 5, 0, 5, 0],
        [0.1, 3, 0.2, 0, 0, 7],
    ]
    counts = np.ones((_STATES + 1, _STATES + _FEATURE_OFFSETS[-1]))
    counts[:, :_STATES] = [*transitions, *transitions, [2, 7, 1, 0, 0, 0]]
    counts[:_STATES, _STATES : _STATES + _FEATURE_SIZES["marker"]] = [
        [16, 0.01, 0.01, 0.2, 0.2, 0.2, 0.2, 1],
        [0.01, 16, 0.01, 3, 0.2, 0.5, 0.2, 0.5],
        [0.01, 0.01, 16, 0.2, 3, 0.5, 0.2, 0.5],
        *[[0.01, 0.01, 0.01, 0.1, 0.1, 0.3, 0.5, 20]] * len(ROLES),
    ]
    return counts


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log probabilities, indexed as ``transitions[state, next_state]`` and ``emissions[feature_value, state]``."""

    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray | float = 0.0) -> TranscriptModel:
        """Build a model from the prior plus training counts. The prior favors clear markers and alternating turns."""
        groups = np.split(
            _prior_counts() + counts, _STATES + _FEATURE_OFFSETS[:-1], axis=1
        )
        with np.errstate(divide="ignore"):
            transitions, *emissions = (
                np.log(group / group.sum(axis=1, keepdims=True)) for group in groups
            )
        return cls(transitions, np.hstack(emissions)[:_STATES].T)

    def likeliest_states(self, features: np.ndarray) -> list[int]:
        """Return the most likely state sequence using Viterbi decoding, given one feature row per line."""
        emission_scores = self.emissions[features].sum(axis=1)
        best_scores = self.transitions[_STATES] + emission_scores[0]
        backpointers = []
        for line_scores in emission_scores[1:]:
            path_scores = best_scores[:, None] + self.transitions[:_STATES]
            backpointers.append(path_scores.argmax(axis=0))
            best_scores = path_scores.max(axis=0) + line_scores
        states = [int(best_scores.argmax())]
        for prev_states in reversed(backpointers):
            states.append(int(prev_states[states[-1]]))
        return states[::-1]

    def parse(self, transcript: str) -> list[tuple[str, str]]:
        """Return ``(role, text)`` for each turn, with its marker and surrounding whitespace stripped."""
        lines = _Lines(transcript)
        states = self.likeliest_states(lines.features) if lines.filled else []
        turn_starts = {
            line_no: state
            for line_no, state in zip(lines.filled, states)
            if state < len(ROLES)
        }
        return [
            (ROLES[turn_starts[start]], lines.turn(start, end))
            for start, end in pairwise([*turn_starts, None])
        ]


def fit_transcript_model(examples_df: DataFrame) -> TranscriptModel:
    """Fit the model on ``transcript`` and ``openings`` (the zero-based start ``line`` and ``role`` of each turn).

    Turns with a null or unknown role are ignored. Each batch is pre-aggregated into one small table of counts.
    """

    def compute_batch_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros_like(_prior_counts())
            for transcript, turn_starts in zip(batch["transcript"], batch["openings"]):
                _update_counts(
                    _Lines(transcript.as_py() or ""), turn_starts.as_py() or [], counts
                )
            yield pa.record_batch(
                {"cell": np.arange(counts.size), "count": counts.ravel()}
            )

    add_package_to_worker_path()
    counts_df = examples_df.select("transcript", "openings").mapInArrow(
        compute_batch_counts, "cell long, count double"
    )
    totals = np.zeros_like(_prior_counts())
    for cell, total in counts_df.groupBy("cell").sum("count").collect():
        totals.flat[cell] = total
    return TranscriptModel.from_counts(totals)


def format_chats(
    df: DataFrame, model: TranscriptModel | None = None, transcript: str = "transcript"
) -> DataFrame:
    """Parse a transcript column and add ``turns``, the canonical ``chat`` text, and ``assistant_spans``.

    The spans are the zero-based character ranges to train on. Existing columns with these three names are
    overwritten and all others are preserved. A null or blank transcript yields no turns and an empty chat.
    """
    model = model or TranscriptModel.from_counts()

    def format_batch(texts: Texts) -> dict:
        turns = [model.parse(text.decode(errors="replace")) for text in texts]
        rendered = list(map(render, turns))
        return {
            "turns": turns,
            "chat": [pair[0] for pair in rendered],
            "assistant_spans": [pair[1] for pair in rendered],
        }

    output_types = {
        "turns": "array<struct<role: string, text: string>>",
        "chat": "string",
        "assistant_spans": "array<struct<start: int, end: int>>",
    }
    chat = make_chunked_udf(
        format_batch, ", ".join(map(" ".join, output_types.items()))
    )(transcript)
    return df.withColumns({name: chat[name] for name in output_types})


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Return the canonical chat text and the span of each assistant message, including its end token.

    Control tokens inside a message are escaped with a space so that they cannot start or end a turn.
    """
    parts, spans, offset = [], [], 0
    for role, text in turns:
        header = f"{TURN_START}{role}\n"
        body = text.replace("<|im_", "< |im_") + TURN_END
        if role == "assistant":
            spans.append((offset + len(header), offset + len(header) + len(body)))
        parts.append(f"{header}{body}\n")
        offset += len(parts[-1])
    return "".join(parts), spans


class _Lines:
    """A transcript's lines. ``filled`` holds the non-blank line numbers, each with a row in ``features``."""

    def __init__(self, transcript: str) -> None:
        self._lines = transcript.replace("\r\n", "\n").split("\n")
        self.filled = [
            line_no for line_no, line in enumerate(self._lines) if line.strip()
        ]
        self._markers = {
            line_no: match
            for line_no in self.filled
            if (match := _TURN_MARKER_PATTERN.match(self._lines[line_no]))
        }
        marker_kinds = self._marker_kinds()
        break_flags = [
            self._follows_break(line_no)
            for line_no, kind in marker_kinds.items()
            if line_no and kind < _OUT_OF_PLACE
        ]
        uses_turn_separators = 2 * sum(break_flags) > len(break_flags)
        feature_values = [
            (
                marker_kinds.get(line_no, _NO_MARKER),
                (
                    0
                    if line_no == self.filled[0]
                    else 1 + self._follows_break(line_no) + 2 * uses_turn_separators
                ),
                "?.:".find(self._lines[line_no].rstrip()[-1]) + 1,
                min(
                    len(self._lines[line_no]).bit_length() // 2,
                    _FEATURE_SIZES["length"] - 1,
                ),
            )
            for line_no in self.filled
        ]
        self.features = (
            np.array(feature_values, int).reshape(-1, len(_FEATURE_SIZES))
            + _FEATURE_OFFSETS[:-1]
        )

    def turn(self, start: int, end: int | None) -> str:
        marker_length = self._markers[start].end() if start in self._markers else 0
        return (
            "\n".join(self._lines[start:end])[marker_length:]
            .strip()
            .removesuffix(TURN_END)
            .rstrip()
        )

    def _follows_break(self, line_no: int) -> bool:
        prev_line = self._lines[line_no - 1].rstrip()
        return not prev_line or prev_line.endswith(TURN_END)

    def _marker_kinds(self) -> dict[int, int]:
        fences = [
            line_no for line_no in self.filled if self._lines[line_no].count("```") % 2
        ]
        code_lines = {
            line_no
            for start, end in zip(fences[::2], fences[1::2])
            for line_no in range(start + 1, end)
        }
        prose_markers = {
            line_no: match
            for line_no, match in self._markers.items()
            if line_no not in code_lines
        }
        names = {
            line_no: match[match.lastgroup].lower()
            for line_no, match in prose_markers.items()
        }
        style_scores = Counter()
        for line_no, match in prose_markers.items():
            style_scores[match.lastgroup] += (
                1
                + (names[line_no] in _ROLE_INDEX_BY_NAME)
                + 3 * (line_no == self.filled[0])
            )
        dominant_style = max(style_scores, key=style_scores.get, default=None)
        names = {
            line_no: name
            for line_no, name in names.items()
            if prose_markers[line_no].lastgroup == dominant_style
        }

        kind_by_name = dict(_ROLE_INDEX_BY_NAME)
        # If both user and assistant appear under known aliases, do not treat unknown names as speakers.
        if not {"user", "assistant"} <= {
            ROLES[kind_by_name[name]] for name in names.values() if name in kind_by_name
        }:
            unknown_names = dict.fromkeys(
                name for name in names.values() if name not in kind_by_name
            )
            kind_by_name |= {
                name: min(kind, _OUT_OF_PLACE - 1)
                for kind, name in enumerate(unknown_names, _FIRST_NAME)
            }
        return {
            line_no: kind_by_name.get(names.get(line_no), _OUT_OF_PLACE)
            for line_no in self._markers
        }


def _update_counts(
    lines: _Lines, turn_starts: list[dict | None], counts: np.ndarray
) -> None:
    role_by_line = {start["line"]: start["role"] for start in turn_starts if start}
    role, prev_state = None, _STATES
    for line_no, features in zip(lines.filled, lines.features):
        role = role_by_line.get(line_no, role)
        state = (
            ROLES.index(role) + len(ROLES) * (line_no not in role_by_line)
            if role in ROLES
            else None
        )
        if state is not None:
            counts[state, _STATES + features] += 1
            if prev_state is not None:
                counts[prev_state, state] += 1
        prev_state = state
