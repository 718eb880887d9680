"""Token ids of many texts with a Hugging Face ``tokenizers`` file.

Byte-level tokenizers first split a text into words, numbers, runs of marks and white
space, and then encode each of these pieces by itself.  The encoder here finds the
places where such a split is certain, keeps the ids of every piece it has met and asks
the library only for new ones, which are encoded together.  Where the characters beside
a place leave it open, the text stays in one piece and the library splits it.  The ids
are exactly those of encoding each text whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# texts to encode at once: most of their words repeat, and each word is looked up once
SLICE_BYTES = 4_000_000

# kinds of bytes; those of characters beyond ASCII are WIDE, except for the letters below
BLANK, BREAK, LETTER, DIGIT, MARK, QUOTE, WIDE = range(7)
_KIND = np.full(256, MARK, np.uint8)
_KIND[128:] = WIDE
_KIND[ord(" ")], _KIND[ord("'")], _KIND[9:14] = BLANK, QUOTE, BREAK
_KIND[ord("0") : ord("9") + 1] = DIGIT
_KIND[ord("A") : ord("Z") + 1] = _KIND[ord("a") : ord("z") + 1] = LETTER

# Latin, Greek and Cyrillic letters of two bytes, by code point
_LETTERS = np.zeros(0x800, bool)
for _range in ("ÀÖ", "Øö", "øɏ", "ΑΡ", "Σϡ", "Ѐҁ", "Ҋԯ"):
    _LETTERS[ord(_range[0]) : ord(_range[1]) + 1] = True

# what two neighbouring bytes say about a split between them, by 8 * kind + kind
SPLIT, IN_SPACE, AFTER_BREAK, AFTER_WIDE = 1, 2, 3, 4
_BETWEEN = np.zeros((8, 8), np.uint8)
_BETWEEN[LETTER : QUOTE + 1, BLANK : BREAK + 1] = SPLIT
_BETWEEN[LETTER, DIGIT : QUOTE + 1] = _BETWEEN[MARK, LETTER : DIGIT + 1] = SPLIT
_BETWEEN[DIGIT, [LETTER, MARK, QUOTE]] = SPLIT
_BETWEEN[BLANK : BREAK + 1, BLANK : BREAK + 1] = IN_SPACE
_BETWEEN[BREAK, LETTER : QUOTE + 1] = AFTER_BREAK
_BETWEEN[WIDE, BLANK : BREAK + 1] = AFTER_WIDE
_BETWEEN = _BETWEEN.ravel()

# UTF-8 of white space beyond ASCII, as numbers of two and of three bytes
_SPACES = "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
_WIDE_SPACES = [int.from_bytes(c.encode()) for c in _SPACES]

# byte-level vocabularies write bytes that do not print as the characters from U+0100 on;
# byte 255, which is in no UTF-8 text, stands for the line feed that parts pieces here
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTE_CHARS = np.arange(256, dtype="<u4")
_BYTE_CHARS[_HIDDEN] = 256 + np.arange(len(_HIDDEN))
_BYTE_CHARS[255] = ord("\n")


def default_tokenizer() -> str:
    """The 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _kinds(data: np.ndarray) -> np.ndarray:
    kind = _KIND[data]
    lead = np.flatnonzero((data >= 0xC3) & (data < 0xD5))
    lead = lead[_LETTERS[(data[lead] & 0x1F).astype(np.int64) << 6 | data[lead + 1] & 0x3F]]
    kind[lead] = kind[lead + 1] = LETTER
    return kind


def piece_edges(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Ascending places in the UTF-8 bytes ``data`` where pieces begin or end.

    ``bounds`` are the places where texts begin or end, from 0 to ``len(data)``.
    """
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    kind = _kinds(data)
    between = _BETWEEN[(kind[:-1] << 3) | kind[1:]]
    at = np.flatnonzero(between) + 1
    what = between[at - 1]
    # the last white space before other text goes with that text
    inner = at[what == IN_SPACE]
    inner = inner[~edge[inner + 1]]
    follows = kind[inner + 1]
    inner = inner[(follows >= LETTER) & (follows <= QUOTE)]
    # and is a piece of its own if it is no blank, and known to be the last one
    breaks = at[what == AFTER_BREAK]
    breaks = breaks[kind[breaks - 2] != WIDE]
    wide = at[what == AFTER_WIDE]
    if len(wide):
        two = data[wide - 2].astype(np.int64) << 8 | data[wide - 1]
        three = data[wide - 3].astype(np.int64) << 16 | two
        wide = wide[~(np.isin(two, _WIDE_SPACES) | np.isin(three, _WIDE_SPACES))]
    for found in (at[what == SPLIT], inner, breaks, wide):
        edge[found] = True
    return np.flatnonzero(edge)


class _Pieces(dict):
    """Piece -> number; a new piece gets the next number and waits in ``new``."""

    def __init__(self):
        super().__init__()
        self.new: list[bytes] = []

    def __missing__(self, piece: bytes) -> int:
        number = self[piece] = len(self)
        self.new.append(piece)
        return number


class TokenEncoder:
    """Encode texts in batches; ``max_pieces`` bounds the memory kept between batches."""

    def __init__(self, tokenizer_file: str, max_pieces: int = 800_000):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # a special token's string inside a text is ordinary text
        self.tokenizer.encode_special_tokens = True
        splitter = self.tokenizer.pre_tokenizer
        # tokenizers that split in another way get every text whole
        self.by_piece = (
            self.tokenizer.normalizer is None
            and isinstance(splitter, pre_tokenizers.ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
        )
        # the same vocabulary for pieces that are split already, one a line
        self.lines = Tokenizer(self.tokenizer.model)
        self.lines.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.width = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.width[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.max_pieces = max_pieces
        self._reset()

    def _reset(self) -> None:
        self.pieces = _Pieces()
        self.ids = np.zeros(1 << 16, np.uint32)
        self.first = np.zeros(1 << 14, np.int64)
        self.count = np.zeros(1 << 14, np.int64)
        self.used = 0

    def _whole(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts on end and their numbers, as the library splits and encodes them."""
        texts = [text.decode() for text in texts]
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.array([len(i) for i in ids], np.int64)
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(counts.sum())), counts

    def _split(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The same for pieces that the library would not split any further."""
        chars = _BYTE_CHARS[np.frombuffer(b"\xff".join(pieces), np.uint8)].tobytes().decode("utf-32-le")
        ids = np.array(self.lines.encode_batch_fast([chars], add_special_tokens=False)[0].ids, np.uint32)
        # a token stands for as many bytes as it has characters, which tells where each piece ends
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        return ids, np.diff(np.searchsorted(np.cumsum(self.width[ids]), ends) + 1, prepend=0)

    def _learn(self) -> None:
        new, self.pieces.new = self.pieces.new, []
        if not new:
            return
        known = len(self.pieces) - len(new)
        while len(self.pieces) > len(self.first):
            self.first = np.concatenate([self.first, np.zeros_like(self.first)])
            self.count = np.concatenate([self.count, np.zeros_like(self.count)])
        kind = _kinds(np.frombuffer(b"".join(new), np.uint8))
        unsure = kind == WIDE
        unsure[:-1] |= (kind[:-1] == QUOTE) & (kind[1:] == LETTER)  # 's, 'll and others are pieces
        ends = np.cumsum(np.fromiter(map(len, new), np.int64, len(new)))
        mixed = np.zeros(len(new), bool)
        mixed[np.searchsorted(ends, np.flatnonzero(unsure), "right")] = True
        for which, encode in ((np.flatnonzero(~mixed), self._split), (np.flatnonzero(mixed), self._whole)):
            if not len(which):
                continue
            pieces = [new[i] for i in which]
            ids, counts = encode(pieces)
            while self.used + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.ids[self.used : self.used + len(ids)] = ids
            self.count[known + which] = counts
            self.first[known + which] = self.used + np.cumsum(counts) - counts
            self.used += len(ids)

    def _by_piece(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self.pieces) > self.max_pieces:
            self._reset()
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        edges = piece_edges(data, bounds)
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(data)]
        found = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, buffers).dictionary_encode()
        distinct = found.dictionary.to_numpy(zero_copy_only=False)
        numbers = np.fromiter(map(self.pieces.__getitem__, distinct), np.int64, len(distinct))
        self._learn()
        numbers = numbers[found.indices.to_numpy()]
        counts = self.count[numbers]
        ends = np.concatenate([[0], np.cumsum(counts)])
        flat = self.ids[np.repeat(self.first[numbers] - ends[:-1], counts) + np.arange(ends[-1])]
        return flat, np.diff(ends[np.searchsorted(edges, bounds)])

    def encode(self, texts: pa.Array | list[str | None], end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts on end (``uint32``) and the number of ids of each text.

        A NULL text counts as empty.  ``end_id`` is appended to every text.
        """
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if self.by_piece and len(texts):
            flat, lengths = self._by_piece(texts)
        else:
            flat, lengths = self._whole(texts.cast(pa.large_binary()).to_pylist())
        if end_id is not None:
            flat = np.insert(flat, np.cumsum(lengths), np.uint32(end_id))
            lengths = lengths + 1
        return flat, lengths


def text_slices(texts: pa.Array, max_bytes: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Ranges ``(start, end)`` over an array of texts, of about ``max_bytes`` bytes each."""
    start = size = 0
    for i, n in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        size += n
        if size >= max_bytes:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def worker_encoder(tokenizer_file: str) -> TokenEncoder:
    """The encoder of this Python worker; Spark reuses workers, so it outlives a task."""
    import tokenizers

    kept = vars(tokenizers).setdefault("_worker_encoders", {})
    if tokenizer_file not in kept:
        kept[tokenizer_file] = TokenEncoder(tokenizer_file)
    return kept[tokenizer_file]
