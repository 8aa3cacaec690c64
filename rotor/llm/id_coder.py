"""A range coder for token ids that mixes predictions of order 0, 1 and 2.

Ids are cut into blocks of at most `BLOCK`. In a block the last id to follow the same
id (order 1), and the last to follow the same two (order 2), are predictions that grow
more trusted each time they come true; all else falls to the frequencies of ids (order
0). Each state of trust splits the coder's range between the three orders as it pays on
average over the strip of blocks that are coded together.

Blocks start from nothing, carry a checksum, and take each step together, one numpy
operation for all of them. A strip is one string of bytes that needs nothing else.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 1024
STRIP = 4096 * BLOCK
SLOTS = 10  # bits: contexts that a block remembers, of either order
TRUST = 3  # bits: how often in a row a prediction came true
SHARES = 6  # bits: parts in which the range is split between orders
STATES = 2 << 2 * TRUST
LEAST = np.uint64(1 << 31)  # the range never stays below this
WORD = np.uint64(32)


class _Contexts:
    """What each block has seen so far."""

    def __init__(self, blocks: int):
        self.base = np.arange(blocks, dtype=np.int64) << SLOTS
        self.tables = [np.zeros(blocks << SLOTS, np.int32) for _ in range(2)]
        self.last = self.earlier = np.zeros(blocks, np.int32)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The state of trust, and the ids predicted by orders 1 and 2."""
        mask = (1 << SLOTS) - 1
        self.at = [self.base + (self.last & mask), self.base + ((self.last * 5 + self.earlier * 77) & mask)]
        self.found = [table.take(at) for table, at in zip(self.tables, self.at)]
        one, two = self.found
        self.ids = [one >> TRUST, two >> TRUST]
        trust = (1 << TRUST) - 1
        self.trust = [one & trust, two & trust]
        same = self.ids[0] == self.ids[1]
        return (((same << TRUST) + self.trust[1]) << TRUST) + self.trust[0], *self.ids

    def learn(self, ids: np.ndarray) -> None:
        new = (ids << TRUST) + 1
        for table, at, guess, trust in zip(self.tables, self.at, self.ids, self.trust):
            table[at] = new + (guess == ids) * np.minimum(trust, (1 << TRUST) - 2)
        self.earlier, self.last = self.last, ids


def _frequencies(counts: np.ndarray, bits: int) -> np.ndarray:
    """Counts scaled to a sum of 2 ** bits, none below 1."""
    scaled = 1 + counts * ((1 << bits) - len(counts)) // max(1, int(counts.sum()))
    scaled[scaled.argmax()] += (1 << bits) - scaled.sum()
    return scaled


def _shares(events: np.ndarray) -> np.ndarray:
    """For each state, the parts of the range for orders 2, 1 and 0; none is without
    a part that has ever been needed."""
    total = 1 << SHARES
    counts = events.reshape(-1, 3)
    parts = np.maximum(counts * total // np.maximum(counts.sum(1, keepdims=True), 1), counts > 0)
    rows = np.arange(len(parts))
    parts[rows, parts.argmax(1)] += total - parts.sum(1)
    return parts


class _Ranges:
    """Where in the range each event starts and how much of it it takes. An event is
    3 * state + 0 (order 2 was right), 1 (order 1) or 2 (neither)."""

    def __init__(self, parts: np.ndarray, frequencies: np.ndarray, bits: int):
        self.bits = np.uint64(bits + SHARES)
        two, one, none = (parts.astype(np.int64) << bits).T
        zero = np.zeros_like(two)
        self.start = np.stack([zero, two, two + one], 1).ravel()
        self.size = np.stack([two, one, zero], 1).ravel()
        self.scale = np.stack([zero, zero, none >> bits], 1).ravel()
        self.below = np.cumsum(frequencies) - frequencies
        self.own = frequencies

    def of(self, events: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        events = events.astype(np.intp)
        scale = self.scale.take(events)
        start = self.start.take(events) + scale * self.below.take(numbers)
        return start.view(np.uint64), (self.size.take(events) + scale * self.own.take(numbers)).view(np.uint64)


def _coded(events: np.ndarray, numbers: np.ndarray, ranges: _Ranges) -> tuple[np.ndarray, np.ndarray]:
    """The words of all blocks, one block after another, and the number of each block's."""
    steps, blocks = events.shape
    low, width = np.zeros(blocks, np.uint64), np.full(blocks, (1 << 63) - 1, np.uint64)
    words, count = np.zeros((blocks, steps + 2), np.uint64), np.zeros(blocks, np.int64)
    for event, number in zip(events, numbers):
        start, size = ranges.of(event, number)
        width >>= ranges.bits
        low += start * width
        width *= size
        full = np.flatnonzero(width < LEAST)
        out = low[full]
        words[full, count[full]] = out >> np.uint64(31)
        low[full] = (out & (LEAST - np.uint64(1))) << WORD
        width[full] <<= WORD
        count[full] += 1
    words[np.arange(blocks), count] = (low + LEAST - np.uint64(1)) >> np.uint64(31)
    while (carry := words >> WORD).any():  # a word above 32 bits hands on to the one before
        words &= np.uint64(0xFFFFFFFF)
        words[:, :-1] += carry[:, 1:]
    count += 1
    return words[np.arange(steps + 2) < count[:, None]].astype("<u4"), count


def packed(ids: np.ndarray) -> bytes:
    """A strip of at most `STRIP` ids, each from 0 to below 2 ** 24, as bytes."""
    size = len(ids)
    if not size:
        return np.zeros(1, "<u4").tobytes()
    steps = min(size, BLOCK)
    blocks = -(-size // steps)
    table = np.full(blocks * steps, ids[-1], np.int32)
    table[:size] = ids
    sums = np.array([zlib.crc32(row) for row in table.reshape(blocks, steps).astype("<u4")], "<u4")
    table = np.ascontiguousarray(table.reshape(blocks, steps).T)

    contexts, events = _Contexts(blocks), np.zeros((steps, blocks), np.int16)
    for step, now in enumerate(table):
        state, one, two = contexts.predict()
        events[step] = state * 3 + np.where(two == now, 0, 2 - (one == now))
        contexts.learn(now)
    parts = _shares(np.bincount(events.ravel(), minlength=3 * STATES))
    counts = np.bincount(table[events % 3 == 2])
    known = np.flatnonzero(counts)
    if not len(known):
        known, counts = table[0, :1].astype(np.int64), np.ones(int(table[0, 0]) + 1, np.int64)
    bits = max(16, len(known).bit_length() + 1)
    frequencies = _frequencies(counts[known], bits)
    numbers = np.zeros(int(table.max()) + 1, np.int32)
    numbers[known] = np.arange(len(known))
    words, lengths = _coded(events, numbers[table], _Ranges(parts, frequencies, bits))
    head = np.array([size, steps, len(known), bits], "<u4")
    model = zlib.compress(np.concatenate([np.diff(known, prepend=0), frequencies]).astype("<u4").tobytes() + parts.astype("<u1").tobytes(), 1)
    return b"".join([head.tobytes(), len(model).to_bytes(4, "little"), model, lengths.astype("<u2").tobytes(), sums.tobytes(), words.tobytes()])


def unpacked_ids(strip: bytes) -> np.ndarray:
    """The ids of a strip. Fails if a block's checksum does not match."""
    if len(strip) == 4:
        return np.zeros(0, np.int32)
    size, steps, kinds, bits, model_size = np.frombuffer(strip, "<u4", 5).tolist()
    blocks, at = -(-size // steps), 20 + model_size
    model = zlib.decompress(strip[20:at])
    known, frequencies = np.frombuffer(model, "<u4", 2 * kinds).astype(np.int64).reshape(2, -1)
    known = np.cumsum(known).astype(np.int32)
    parts = np.frombuffer(model, "<u1", offset=8 * kinds).reshape(-1, 3)
    ranges = _Ranges(parts, frequencies, bits)
    number_at = np.repeat(np.arange(kinds, dtype=np.int32), frequencies)
    lengths = np.frombuffer(strip, "<u2", blocks, at).astype(np.int64)
    sums = np.frombuffer(strip, "<u4", blocks, at + 2 * blocks)
    words = np.frombuffer(strip, "<u4", offset=at + 6 * blocks)

    # a bit of 0 in front of each block, and words of 0 behind it
    table = np.zeros((blocks, int(lengths.max()) + 3), np.uint64)
    table[:, 1:][np.arange(table.shape[1] - 1) < lengths[:, None]] = words
    table = ((table[:, :-1] & np.uint64(1)) << np.uint64(31)) | (table[:, 1:] >> np.uint64(1))
    code, width = (table[:, 0] << WORD) | table[:, 1], np.full(blocks, (1 << 63) - 1, np.uint64)
    next_word = np.arange(blocks) * table.shape[1] + 2
    table = table.ravel()

    contexts, out = _Contexts(blocks), np.zeros((steps, blocks), np.int32)
    second, either, scale = (x.reshape(-1, 3)[:, k].copy() for x, k in ((ranges.start, 1), (ranges.start, 2), (ranges.scale, 2)))
    scale = np.maximum(scale, 1)
    for step in range(steps):
        state, one, two = contexts.predict()
        width >>= ranges.bits
        place = (code // np.maximum(width, np.uint64(1))).view(np.int64)
        rest = place - either.take(state)
        number = number_at.take(np.maximum(rest, 0) // scale.take(state), mode="clip")  # a damaged block may point anywhere
        now, event = known.take(number), state * 3 + 2
        guessed = np.flatnonzero(rest < 0)
        by_two = place[guessed] < second[state[guessed]]
        now[guessed] = np.where(by_two, two[guessed], one[guessed])
        event[guessed] -= 1 + by_two
        start, own = ranges.of(event, number)
        code -= start * width
        width *= own
        low = np.flatnonzero(width < LEAST)
        words_at = next_word[low]
        code[low] = (code[low] << WORD) | table.take(words_at, mode="clip")
        width[low] <<= WORD
        next_word[low] = words_at + 1
        contexts.learn(now)
        out[step] = now
    out = np.ascontiguousarray(out.T)
    for block, (row, expected) in enumerate(zip(out.astype("<u4"), sums.tolist())):
        if zlib.crc32(row) != expected:
            raise ValueError(f"block {block} of the strip is damaged")
    return out.ravel()[:size]
