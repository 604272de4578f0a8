"""An adaptive, context-mixing range coder for blocks of token ids.

The probability of the next id is a weighted sum of three predictions:

- order 0: the frequency of each id in the block so far,
- order 1: the id predicted from the previous id,
- order 2: the id predicted from the previous two ids.

Each context adapts its weight to its prediction hit rate. Every block starts from an empty model
and has its own checksums, so it can be decoded independently and corruption does not affect other blocks.

A block is split into *lanes* of consecutive ids. Each lane has its own range, and all lanes advance in
lockstep, one array element per lane, while updating a shared model. Their digits are interleaved in the
order the decoder reads them::

    block    = number of ids, checksum, CRC-32 of the ids (u32 each), alphabet, digits (u16)
    checksum = CRC-32 of alphabet and digits, seeded with the number of ids
    alphabet = the block's distinct ids (u32), delta-encoded and deflated
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from auditlake.llm.tokens import ID_TYPE

# Keeps the total frequency within 2^30, even if every id in the block is distinct.
MAX_BLOCK_IDS = 1 << 21

_HEADER = struct.Struct("<3I")
_IDS_PER_LANE = 600

# A range is at most three digits wide and is renormalized by one digit whenever it falls below two.
_DIGIT = np.dtype("<u2")
_DIGIT_BITS = 16
_RANGE_DIGITS = 3
_FULL_RANGE = 1 << (_RANGE_DIGITS * _DIGIT_BITS)
_RENORMALIZATION_THRESHOLD = _FULL_RANGE >> _DIGIT_BITS

# A context entry packs a rank into the high bits and a weight out of 256 into the low bits.
# The entry is replaced when its weight decays below the initial weight.
_WEIGHT_BITS = 8
_FULL_WEIGHT = 1 << _WEIGHT_BITS
_INITIAL_WEIGHT = 16

# Each update moves a weight a quarter of the way to its target, rounded down, so hits saturate it at exactly 255.
_LEARNING_SHIFT = 2
_HIT_TARGET_WEIGHT = 258

_ORDER_2_SLOTS = 1 << 18
_MAX_LOOKUP_SIZE = 1 << 22


class CorruptBlockError(ValueError):
    """Raised when stored bytes do not match their checksum."""


def encode_block(ids: np.ndarray) -> bytes:
    """Encode a block of 1 to ``MAX_BLOCK_IDS`` unsigned 32-bit ids."""
    if not 0 < len(ids) <= MAX_BLOCK_IDS:
        raise ValueError(f"a block holds 1 to {MAX_BLOCK_IDS} ids")
    alphabet, ranks = _alphabet_and_ranks(ids)
    lanes, steps = _lane_shape(len(ids))
    model = _ContextMixingModel(len(alphabet), lanes)

    # Each id emits at most two digits.
    digits = np.zeros((2 * steps + _RANGE_DIGITS) * lanes, np.int32)
    low, width, next_digit = (
        np.zeros(lanes, np.int64),
        np.full(lanes, _FULL_RANGE),
        np.arange(lanes),
    )

    def emit_digits(lane_indices: np.ndarray) -> np.ndarray:
        lane_low = low[lane_indices]
        positions = next_digit[lane_indices]
        digits[positions] = lane_low // _RENORMALIZATION_THRESHOLD
        low[lane_indices] = (lane_low & (_RENORMALIZATION_THRESHOLD - 1)) << _DIGIT_BITS
        next_digit[lane_indices] = positions + lanes
        return positions

    read_order = [np.arange(_RANGE_DIGITS * lanes)]
    for rank in (
        np.pad(ranks, (0, lanes * steps - len(ids))).reshape(lanes, steps).T.copy()
    ):
        cum_freq, freq = model.advance(rank)
        width >>= model.total_bits
        low += width * cum_freq
        width *= freq
        while len(narrow_lanes := (width < _RENORMALIZATION_THRESHOLD).nonzero()[0]):
            read_order.append(emit_digits(narrow_lanes) + _RANGE_DIGITS * lanes)
            width[narrow_lanes] <<= _DIGIT_BITS
    for _ in range(_RANGE_DIGITS):
        emit_digits(np.arange(lanes))

    rows = digits.reshape(-1, lanes)
    for row in range(next_digit.max() // lanes - 1, 0, -1):
        rows[row - 1] += rows[row] >> _DIGIT_BITS
    encoded = digits.take(np.concatenate(read_order)).astype(_DIGIT)
    body = (
        zlib.compress(np.diff(alphabet, prepend=0).astype(ID_TYPE)) + encoded.tobytes()
    )
    return (
        _HEADER.pack(
            len(ids),
            zlib.crc32(body, len(ids)),
            zlib.crc32(np.ascontiguousarray(ids, ID_TYPE)),
        )
        + body
    )


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises :class:`CorruptBlockError` if validation fails."""
    length, body_checksum, ids_checksum = _HEADER.unpack_from(block.ljust(_HEADER.size))
    if (
        zlib.crc32(body := block[_HEADER.size :], length) != body_checksum
        or not 0 < length <= MAX_BLOCK_IDS
    ):
        raise CorruptBlockError("a block does not match its checksum")
    decompressor = zlib.decompressobj()
    alphabet = np.cumsum(
        np.frombuffer(decompressor.decompress(body), ID_TYPE), dtype=ID_TYPE
    )
    digits = np.frombuffer(decompressor.unused_data, _DIGIT)
    lanes, steps = _lane_shape(length)
    model = _ContextMixingModel(len(alphabet), lanes)

    # The offset is the code value minus the range's lower bound. All these integers are exact in float64.
    offset = np.zeros(lanes)
    width = np.full(lanes, float(_FULL_RANGE))
    read_pos = _RANGE_DIGITS * lanes
    for initial_digits in digits[:read_pos].reshape(_RANGE_DIGITS, lanes):
        offset = offset * (1 << _DIGIT_BITS) + initial_digits
    ranks = np.empty((steps, lanes), np.int32)
    for rank in ranks:
        width = np.floor(width * 0.5**model.total_bits)
        rank[:] = model.rank_at((offset / width).astype(np.int32))
        cum_freq, freq = model.advance(rank)
        offset -= width * cum_freq
        width *= freq
        while len(narrow_lanes := (width < _RENORMALIZATION_THRESHOLD).nonzero()[0]):
            offset[narrow_lanes] = (
                offset[narrow_lanes] * (1 << _DIGIT_BITS)
                + digits[read_pos : read_pos + len(narrow_lanes)]
            )
            width[narrow_lanes] *= 1 << _DIGIT_BITS
            read_pos += len(narrow_lanes)

    ids = alphabet.take(ranks.T.ravel()[:length])
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlockError("decoded ids do not match their checksum")
    return ids


class _ContextPredictor:
    """Higher-order predictor that stores a predicted rank and an adaptive weight for each context."""

    def __init__(self, num_slots: int, lanes: int) -> None:
        self._entries = np.zeros(num_slots, np.int32)
        self.look_up(np.zeros(lanes, np.int32))

    def look_up(self, context: np.ndarray) -> None:
        self._slots = context.astype(np.intp)
        entries = self._entries.take(self._slots)
        self.guess, self.weight = entries >> _WEIGHT_BITS, entries & (_FULL_WEIGHT - 1)

    def learn(self, rank: np.ndarray, hit: np.ndarray) -> None:
        """Update each context's weight after a hit or miss. If lanes share a context, the last write wins."""
        weight = self.weight + (
            (hit * _HIT_TARGET_WEIGHT - self.weight) >> _LEARNING_SHIFT
        )
        prediction = self.guess + (rank - self.guess) * (weight < _INITIAL_WEIGHT)
        self._entries[self._slots] = prediction << _WEIGHT_BITS | np.maximum(
            weight, _INITIAL_WEIGHT
        )


class _ContextMixingModel:
    """Mixture distribution over each lane's next id, indexed by rank in the alphabet.

    The total frequency of ``2 ** total_bits`` is divided into intervals in ascending rank order. Each interval
    holds the full mass of any higher order that predicts the rank, followed by its order-0 frequency.
    """

    def __init__(self, alphabet_size: int, lanes: int) -> None:
        self._order_0_bits = max((alphabet_size - 1).bit_length() + 1, 17)
        self.total_bits = self._order_0_bits + _WEIGHT_BITS
        self._counts = np.ones(alphabet_size, np.int64)
        self._uncounted = []
        self._steps = 0
        self._order_1 = _ContextPredictor(alphabet_size, lanes)
        self._order_2 = _ContextPredictor(_ORDER_2_SLOTS, lanes)
        self._previous = np.zeros(lanes, np.int32)
        # Order 1 has few contexts, so with many lanes it only needs updating every few steps.
        self._order_1_pause = 1 + lanes // 1024
        self._share_out()
        self._mix()

    def rank_at(self, cum_freq: np.ndarray) -> np.ndarray:
        """Return the rank whose cumulative frequency interval contains ``cum_freq``."""
        pred_1 = self._order_1.guess
        pred_2 = self._order_2.guess
        start_1 = self._weight_0 * self._starts.take(pred_1) + self._mass_2 * (
            pred_2 < pred_1
        )
        start_2 = self._weight_0 * self._starts.take(pred_2) + self._mass_1 * (
            pred_1 < pred_2
        )
        context_mass = np.minimum(np.maximum(cum_freq, start_1) - start_1, self._mass_1)
        context_mass += np.minimum(
            np.maximum(cum_freq, start_2) - start_2, self._mass_2
        )
        return self._rank_by_point.take(
            ((cum_freq - context_mass) / self._weight_0).astype(np.intp)
        )

    def advance(self, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with the observed rank and return its pre-update cumulative frequency and frequency."""
        pred_1 = self._order_1.guess
        pred_2 = self._order_2.guess
        index = rank.astype(np.intp)
        hit_1 = (pred_1 == rank).astype(np.int32)
        hit_2 = (pred_2 == rank).astype(np.int32)
        cum_freq = self._weight_0 * self._starts.take(index)
        cum_freq += self._mass_1 * (pred_1 < rank) + self._mass_2 * (pred_2 < rank)
        freq = (
            self._weight_0 * self._shares.take(index)
            + self._mass_1 * hit_1
            + self._mass_2 * hit_2
        )

        if self._steps % self._order_1_pause == 0:
            self._order_1.learn(rank, hit_1)
        self._order_2.learn(rank, hit_2)
        self._order_1.look_up(index)
        self._order_2.look_up((self._previous * 162_013 + rank) & (_ORDER_2_SLOTS - 1))
        self._previous = rank
        self._uncounted.append(rank)
        self._steps += 1
        # Rebuilding the order-0 frequency table is expensive, so wait until the number of ids seen has doubled.
        if self._steps.bit_count() == 1:
            self._counts += np.bincount(
                np.concatenate(self._uncounted), minlength=len(self._counts)
            )
            self._uncounted.clear()
            self._share_out()
        self._mix()
        return cum_freq, freq

    def _mix(self) -> None:
        """Compute the mixture weights.

        Order 2 is allocated first. Order 1 gets a fraction of the remainder, or zero if it makes the same
        prediction as order 2. Order 0 gets the rest.
        """
        remaining_weight = _FULL_WEIGHT - self._order_2.weight
        weight_1 = (remaining_weight * self._order_1.weight >> _WEIGHT_BITS) * (
            self._order_1.guess != self._order_2.guess
        )
        self._weight_0 = remaining_weight - weight_1
        self._mass_1, self._mass_2 = (
            weight_1 << self._order_0_bits,
            self._order_2.weight << self._order_0_bits,
        )

    def _share_out(self) -> None:
        available_mass = (1 << self._order_0_bits) - len(self._counts)
        self._shares = (1 + self._counts * available_mass // self._counts.sum()).astype(
            np.int32
        )
        self._starts = np.cumsum(self._shares, dtype=np.int32) - self._shares
        self._rank_by_point = np.repeat(
            np.arange(len(self._counts), dtype=np.int32), self._shares
        )


def _lane_shape(num_ids: int) -> tuple[int, int]:
    """Return the lane count and lane length for ``num_ids`` ids. Trailing lanes are padded."""
    lanes = -(-num_ids // _IDS_PER_LANE)
    return lanes, -(-num_ids // lanes)


def _alphabet_and_ranks(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and each id's rank among them. Small ids use a lookup table to avoid a sort."""
    if ids.max() >= _MAX_LOOKUP_SIZE:
        alphabet, ranks = np.unique(ids, return_inverse=True)
        return alphabet, ranks.astype(np.int32)
    indices = ids.astype(np.intp)
    present = np.bincount(indices) > 0
    return np.flatnonzero(present), (np.cumsum(present, dtype=np.int32) - 1).take(
        indices
    )
