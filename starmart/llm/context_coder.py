"""Lossless compression of token ids by context mixing and range coding.

Ids are cut into blocks of at most ``BLOCK`` ids.  Every block starts from an empty
model and carries its own checksum, so any block can be read alone and damage stays
inside it.  Within a block three models predict the next id: order 0 counts how often
each id has occurred, order 1 and order 2 remember the id that last followed the
previous one or two ids.  Their mixture is one exact integer distribution: the two
predicted ids get extra probability in proportion to how often predictions of that
confidence have come true in this block so far.  A carry-less range coder then
writes the id at the cost the mixture gives it.

A block is read as ``lanes`` parallel runs of ids that share the models, one numpy
step per position, so no Python code runs per id.  The longer the block, the more lanes
it has; their number is stored, so blocks with any number of lanes can be read.  All
arithmetic is on integers and gives the same bytes on every machine.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"CMR1"
BLOCK = 1 << 21
_HEAD = "<IIIII"  # ids, vocabulary, lanes, words, crc32 of the ids
_U = np.uint64
_LOW32 = _U(0xFFFFFFFF)
_CONTEXTS = 1 << 18
_BITS = 3
_LEVELS = 1 << _BITS
# how sureness changes after a miss (it halves) and after a hit (one more), by level
_CHANGE = np.array([(s >> 1) - s for s in range(_LEVELS)] + [min(s + 1, _LEVELS - 1) - s for s in range(_LEVELS)], np.int32)
_GAIN = 16  # weight of one occurrence against the one each id starts with


class _Model:
    """The shared predictors of one block; encoder and decoder drive it alike.

    An entry of ``order1`` (by last id) and ``order2`` (by a hash of the last two) is
    the id seen there last times ``_LEVELS``, plus how sure it has become.
    """

    def __init__(self, vocabulary: int, lanes: int):
        self.count = np.ones(vocabulary, np.int64)
        self.pending: list[np.ndarray] = []
        self.next_refresh = 1
        self.step = 0
        self._refresh()
        self.tables = np.zeros(vocabulary, np.int32), np.zeros(_CONTEXTS, np.int32)
        # predictions made and come true, per order and level of sureness
        self.tried = np.full((2, _LEVELS), 8, np.int64)
        self.true = np.ones((2, _LEVELS), np.int64)
        self.keys = [np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)]

    def _refresh(self) -> None:
        if self.pending:
            self.count += _GAIN * np.bincount(np.concatenate(self.pending), minlength=len(self.count))
            self.pending = []
        # with both extra weights at their largest, 64 times the last sum still fits
        self.start = np.concatenate([[0], np.cumsum(self.count)]).astype(np.uint32)
        self.total0 = int(self.start[-1])

    def predict(self):
        """Predicted ids of orders 1 and 2 and their extra weights, per lane."""
        self.seen = [table.take(key) for table, key in zip(self.tables, self.keys, strict=True)]
        self.guess, self.sure = [e >> _BITS for e in self.seen], [e & (_LEVELS - 1) for e in self.seen]
        odds = np.minimum(256 * self.true // (self.tried - self.true + 1), 7 * 256)
        # the weights depend on the levels alone, so they are looked up
        a1 = self.total0 * odds[0] >> 8
        a2 = (self.total0 + a1[:, None]) * odds[1] >> 8
        both = self.sure[0] * _LEVELS + self.sure[1]
        return self.guess[0], a1.astype(np.uint32).take(self.sure[0]), self.guess[1], a2.astype(np.uint32).take(both)

    def interval(self, x, p1, a1, p2, a2):
        """Where the share of each id ``x`` begins in its lane's distribution, and its size."""
        start = self.start.take(x)
        size = self.start.take(x + 1) - start
        return start + a1 * (p1 < x) + a2 * (p2 < x), size + a1 * (p1 == x) + a2 * (p2 == x)

    def update(self, ids: np.ndarray) -> None:
        fresh = ids << _BITS
        for order, (table, key, seen) in enumerate(zip(self.tables, self.keys, self.seen, strict=True)):
            case = self.sure[order] + ((self.guess[order] == ids).astype(np.int32) << _BITS)
            by_level = np.bincount(case, minlength=2 * _LEVELS)
            self.tried[order] += by_level[:_LEVELS] + by_level[_LEVELS:]
            self.true[order] += by_level[_LEVELS:]
            # a guess that is no longer sure gives way to the id that came instead
            table[key] = np.where(case < 2, fresh, seen + _CHANGE.take(case))
        last = ids.astype(np.int64)
        self.keys = [last, (self.keys[0] * 40503 + last * 9973) & (_CONTEXTS - 1)]
        self.pending.append(ids)
        self.step += 1
        if self.step == self.next_refresh:
            self._refresh()
            self.next_refresh += min(self.step, 16)

    def narrow(self, lanes: int) -> None:
        """Go on with the first ``lanes`` lanes: some runs of a block are one id shorter."""
        self.keys = [key[:lanes] for key in self.keys]


def _renormalise(low, span):
    """Lanes that move on by 32 bits; a range across a carry is cut at the carry."""
    moved = np.flatnonzero(span <= _LOW32)
    if len(moved):
        a, b = low[moved], span[moved]
        cut = (a >> _U(32)) != ((a + b - _U(1)) >> _U(32))
        b = np.where(cut, _U(1 << 32) - (a & _LOW32), b)
        low[moved], span[moved] = a << _U(32), b << _U(32)
        return moved, a >> _U(32)
    return moved, None


def _lanes(n: int) -> int:
    return max(1, min(2048, n // 64), min(1 << 14, n // 192))


def _runs(n: int, lanes: int) -> np.ndarray:
    """Where each lane's run starts; the first ``n % lanes`` runs are one id longer."""
    return np.arange(lanes) * (n // lanes) + np.minimum(np.arange(lanes), n % lanes)


def _encode_block(ids: np.ndarray) -> bytes:
    n, vocabulary, lanes = len(ids), int(ids.max()) + 1, _lanes(len(ids))
    model, runs = _Model(vocabulary, lanes), _runs(n, lanes)
    low, span = np.zeros(lanes, _U), np.full(lanes, 0xFFFFFFFFFFFFFFFF, _U)
    who, words = [], []
    for step in range(-(-n // lanes)):
        active = lanes if step < n // lanes else n % lanes
        if active < lanes:
            model.narrow(active)
        x = ids[runs[:active] + step].astype(np.int32)
        p1, a1, p2, a2 = model.predict()
        start, size = model.interval(x, p1, a1, p2, a2)
        lo, sp = low[:active], span[:active]
        unit = sp // (model.total0 + a1 + a2).astype(_U)
        lo += unit * start.astype(_U)
        np.multiply(unit, size.astype(_U), out=sp)
        moved, out = _renormalise(lo, sp)
        if len(moved):
            who.append(moved)
            words.append(out)
        model.update(x)
    # the decoder holds two words of each lane and takes in the next one at every
    # move, so word k + 2 of a lane is stored where its k-th move happens
    moves = np.concatenate(who) if who else np.zeros(0, np.int64)
    lane = np.concatenate([moves, np.arange(lanes), np.arange(lanes)])
    word = np.concatenate([*words, low >> _U(32), low & _LOW32])
    by_lane = np.argsort(lane.astype(np.uint16), kind="stable")
    of_lane = np.bincount(lane, minlength=lanes)
    begin = np.cumsum(of_lane) - of_lane
    place = np.empty(len(lane), np.int64)
    place[by_lane] = np.arange(len(lane))
    ordered = word[by_lane]
    stream = np.concatenate([ordered[begin], ordered[begin + 1], ordered[place[: len(moves)] + 2]])
    head = struct.pack(_HEAD, n, vocabulary, lanes, len(stream), zlib.crc32(ids.astype("<u4").tobytes()))
    return head + stream.astype("<u4").tobytes()


def _decode_block(n: int, vocabulary: int, lanes: int, stream: np.ndarray) -> np.ndarray:
    model, runs = _Model(vocabulary, lanes), _runs(n, lanes)
    low, span = np.zeros(lanes, _U), np.full(lanes, 0xFFFFFFFFFFFFFFFF, _U)
    code = (stream[:lanes] << _U(32)) | stream[lanes : 2 * lanes]
    used = 2 * lanes
    ids, lane = np.empty(n, np.uint32), np.arange(lanes)
    for step in range(-(-n // lanes)):
        active = lanes if step < n // lanes else n % lanes
        if active < lanes:
            model.narrow(active)
        p1, a1, p2, a2 = model.predict()
        lo, sp, held = low[:active], span[:active], code[:active]
        unit = sp // (model.total0 + a1 + a2).astype(_U)
        at = ((held - lo) // unit).astype(np.int64)
        # take the extra weight of the lower, then of the higher predicted id out
        lower = np.where(p2 < p1, a2, a1)
        for p, a in ((np.minimum(p1, p2), lower), (np.maximum(p1, p2), a1 + a2 - lower)):
            at = np.maximum(np.minimum(at, model.start.take(p).astype(np.int64)), at - a.astype(np.int64))
        # places are looked up in ascending order, which is much faster
        by_place = np.sort(at << 16 | lane[:active])
        x = np.empty(active, np.int32)
        x[by_place & 0xFFFF] = np.searchsorted(model.start, (by_place >> 16).astype(np.uint32), "right") - 1
        start, size = model.interval(x, p1, a1, p2, a2)
        lo += unit * start.astype(_U)
        np.multiply(unit, size.astype(_U), out=sp)
        moved, _ = _renormalise(lo, sp)
        if len(moved):
            held[moved] = (held[moved] << _U(32)) | stream[used : used + len(moved)]
            used += len(moved)
        ids[runs[:active] + step] = x
        model.update(x)
    return ids


def compress_ids(ids: np.ndarray) -> bytes:
    """Coded form of ``ids`` (unsigned 32-bit); an empty array is a header alone."""
    ids = np.ascontiguousarray(ids, np.uint32)
    blocks = np.array_split(ids, -(-len(ids) // BLOCK)) if len(ids) else []
    return MAGIC + b"".join(map(_encode_block, blocks))


def expand_ids(data: bytes) -> np.ndarray:
    """The ids that :func:`compress_ids` was given; raises ``ValueError`` on damage."""
    if data[:4] != MAGIC:
        raise ValueError("not a coded id stream")
    at, blocks = 4, [np.zeros(0, np.uint32)]
    while at < len(data):
        n, vocabulary, lanes, words, checksum = struct.unpack_from(_HEAD, data, at)
        at += struct.calcsize(_HEAD)
        if n > BLOCK or not 0 < lanes <= min(n, 1 << 16) or at + 4 * words > len(data):
            raise ValueError(f"damaged block header before byte {at}")
        stream = np.frombuffer(data, "<u4", words, at).astype(_U)
        at += 4 * words
        try:
            ids = _decode_block(n, vocabulary, lanes, stream)
        except (IndexError, ValueError) as error:
            raise ValueError(f"damaged block before byte {at}") from error
        if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
            raise ValueError(f"checksum mismatch in the block before byte {at}")
        blocks.append(ids)
    return np.concatenate(blocks)
