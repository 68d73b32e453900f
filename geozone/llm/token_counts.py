"""Count the tokens of texts under a byte-level BPE vocabulary, without making them.

The tokenizer is compiled into two finite-state transducers.

1. The *splitter* reads characters and marks where words begin, a space before a word
   being part of it.  A block of text is cut into short chunks.  For each chunk, a map
   tells from every state in which state it ends.  The maps are composed by a parallel
   prefix scan, after which every chunk knows its first state and all chunks run at once.
2. The *word transducer* reads the bytes of a word.  Each transition carries the change
   in the number of tokens so far; the sum is the word's count.  Its states and
   transitions are made when first met, and are kept for the following texts.

Word transducer: a sequence of tokens is what the merges make of its bytes exactly when
no merge ever crosses two neighbours.  So the last token of each prefix follows from the
last tokens of shorter prefixes.  A state holds those that a later token can follow.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from .tables import read

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
BLOCK_BYTES = 1 << 20
CHUNK = 64
#: How many transitions and words a task remembers before it starts afresh.
MOST_KNOWN = 400_000
#: No bytes of a text: one ends each text of a stream, one stands for a special token.
TEXT_END, SPECIAL = b"\xff", b"\xfe"

# What the splitter tells apart.  S stands for the letters s, t, m and d.
SYMBOLS = END, SPACE, BLANK, NUMBER, MARK, QUOTE, LETTER, S, R, V, L, E = range(12)
# Its states: nothing open, inside a kind of word, after one or more blanks (the last one
# a space or not), and within 's, 're, 've or 'll.
STATES = FRESH, WORD, DIGITS, MARKS, ONE_SPACE, ONE_BLANK, SPACES, BLANKS, QUOTED, QUOTED_R, QUOTED_V, QUOTED_L = range(12)
HERE, BACK = 1, 2


def _move(state: int, symbol: int) -> tuple[int, int]:
    """(next state, marks): HERE, a word begins with this character; BACK, one begins
    with the character before it."""
    letter = symbol >= LETTER
    kind = (WORD if letter else
            {END: FRESH, SPACE: ONE_SPACE, BLANK: ONE_BLANK, NUMBER: DIGITS, MARK: MARKS, QUOTE: QUOTED}[symbol])
    opens = kind, HERE if symbol != END else 0
    joined = MARKS if symbol == QUOTE else kind
    if state in (ONE_SPACE, ONE_BLANK, SPACES, BLANKS):
        if symbol in (SPACE, BLANK):
            return SPACES if symbol == SPACE else BLANKS, 0
        if symbol == END:
            return FRESH, 0
        several = BACK if state in (SPACES, BLANKS) else 0
        return (joined, several) if state in (ONE_SPACE, SPACES) else (kind, several | HERE)
    if state == QUOTED:
        if symbol in (S, R, V, L):
            return {S: FRESH, R: QUOTED_R, V: QUOTED_V, L: QUOTED_L}[symbol], 0
        return (MARKS, 0) if joined == MARKS else opens
    if state in (QUOTED_R, QUOTED_V, QUOTED_L):
        if symbol == (L if state == QUOTED_L else E):
            return FRESH, 0
        return (WORD, BACK) if letter else (kind, opens[1] | BACK)
    if state != FRESH and joined == state:
        return state, 0
    return opens


_MOVES = np.array([[_move(state, symbol) for symbol in SYMBOLS] for state in STATES], dtype=np.uint8)
_NEXT, _MARKS = (np.ascontiguousarray(_MOVES[:, :, i]).ravel() for i in (0, 1))
_N = len(SYMBOLS)


@lru_cache(1)
def _symbols() -> np.ndarray:
    """The symbol of every code point."""
    kinds = {"L": LETTER, "N": NUMBER, "Z": BLANK}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], MARK) for c in range(0x110000)], dtype=np.uint8)
    table[[9, 10, 11, 12, 13, 0x85]] = BLANK
    for characters, symbol in ((" ", SPACE), ("'", QUOTE), ("stmd", S), ("r", R), ("v", V), ("l", L), ("e", E)):
        table[[ord(c) for c in characters]] = symbol
    return table


def _read_symbols(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, symbol) of each character of a UTF-8 block."""
    place = np.flatnonzero((block & 0xC0) != 0x80)
    lead = block[place].astype(np.int64)
    symbol = _symbols()[lead]
    wide = np.flatnonzero(lead >= 0xC0)
    if len(wide):
        padded = np.concatenate([block, np.zeros(3, np.uint8)])
        a, at = lead[wide], place[wide]
        b, c, d = (padded[at + i].astype(np.int64) & 0x3F for i in (1, 2, 3))
        code = np.select([a < 0xE0, a < 0xF0], [(a & 0x1F) << 6 | b, (a & 0x0F) << 12 | b << 6 | c],
                         (a & 0x07) << 18 | b << 12 | c << 6 | d)
        symbol[wide] = np.where(a >= SPECIAL[0], END, _symbols()[np.minimum(code, 0x10FFFF)])
    return place, symbol


def _word_marks(symbol: np.ndarray) -> np.ndarray:
    """Whether a word begins with each character, the first of which finds nothing open."""
    n = len(symbol)
    chunks = -(-n // CHUNK)
    padded = np.zeros(chunks * CHUNK, dtype=np.int16)
    padded[:n] = symbol
    grid = np.ascontiguousarray(padded.reshape(chunks, CHUNK).T)  # columns are chunks

    ends = np.repeat(np.arange(_N, dtype=np.int16)[:, None], chunks, axis=1)
    for row in grid:
        ends = _NEXT[ends * _N + row].astype(np.int16)
    reach = 1
    while reach < chunks:  # ends[:, i] covers the chunks from i - reach + 1 to i
        ends[:, reach:] = np.take_along_axis(ends[:, reach:], ends[:, :-reach].astype(np.int64), axis=0)
        reach *= 2
    state = np.concatenate([[FRESH], ends[FRESH, :-1]]).astype(np.int16)

    marks = np.empty_like(grid, dtype=np.uint8)
    for i, row in enumerate(grid):
        move = state * _N + row
        marks[i] = _MARKS[move]
        state = _NEXT[move].astype(np.int16)
    marks = marks.T.reshape(-1)[:n]
    begins = (marks & HERE) > 0
    begins[:-1] |= (marks[1:] & BACK) > 0
    return begins


def _words(stream: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(begins, ends) of the words in a stream of texts, block by block.  A word's
    beginning doesn't depend on what is before it, so a block starts with the last word
    of the one before."""
    at, size = 0, BLOCK_BYTES
    while at < len(stream):
        block = stream[at:at + size]
        place, symbol = _read_symbols(block)
        is_last = at + size >= len(stream)
        if not is_last:  # its last character may be cut
            place, symbol = place[:-1], symbol[:-1]
        begins = _word_marks(symbol)
        bound = begins | (symbol == END)
        bounds, is_word = place[bound], begins[bound]
        if is_last:
            bounds = np.append(bounds, len(block))
        elif len(bounds) < 2:
            size *= 2
            continue
        else:
            is_word = is_word[:-1]
        yield at + bounds[:-1][is_word], at + bounds[1:][is_word]
        at, size = at + int(bounds[-1]), BLOCK_BYTES


class WordTransducer:
    """Counts a word's tokens by the changes along its path.

    Tokens are numbered: single bytes first, then the results of the merges in order."""

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        number = {bytes([b]): b for b in range(256)}
        self.parts = [(b, b) for b in range(256)]
        self.merged: dict[tuple[int, int], int] = {}
        for left, right in merges:
            pair = number[left], number[right]
            self.merged[pair] = number[left + right] = len(self.parts)
            self.parts.append(pair)
        if len(number) != len(self.parts):
            raise ValueError("two merges make the same token")
        # A tree of all tokens: the child of a node by byte, and the token that ends there.
        self.child: dict[int, int] = {}
        self.token = [-1]
        for text, token in number.items():
            node = 0
            for byte in text:
                key = node << 8 | byte
                node = self.child.get(key, 0)
                if not node:
                    node = self.child[key] = len(self.token)
                    self.token.append(-1)
            self.token[node] = token
        self.forget()

    def forget(self) -> None:
        """Keep only the first state.  A state lists the beginnings of tokens that may
        still grow: (node, token before it, tokens up to there less tokens so far)."""
        self.states: list[tuple] = [((0, -1, 0),)]
        self.numbers: dict[tuple, int] = {self.states[0]: 0}
        self.moves: dict[int, tuple[int, int]] = {}

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge crosses the border between two tokens.

        Undoes their merges, latest first.  Two neighbours at the border could have been
        merged if that comes before the merges that took them; of equal merges, the left
        one comes first."""
        left_taken = right_taken = len(self.parts)
        while True:
            if (across := self.merged.get((left, right))) is not None and across < left_taken and across <= right_taken:
                return False
            if left < 256 and right < 256:
                return True
            if left > right:
                left_taken, left = left, self.parts[left][1]
            else:
                right_taken, right = right, self.parts[right][0]

    def _compile(self, key: int) -> tuple[int, int]:
        """The transition of (state, byte): next state and change in tokens."""
        byte, grown, last, change = key & 255, [], -1, 0
        for node, before, tokens in self.states[key >> 8]:
            node = self.child.get(node << 8 | byte)
            if node is None:
                continue
            token = self.token[node]
            if last < 0 <= token and (before < 0 or self.stay_apart(before, token)):
                last, change = token, tokens + 1
            grown.append((node, before, tokens))
        state = (*((node, before, tokens - change) for node, before, tokens in grown), (0, last, 0))
        number = self.numbers.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
        self.moves[key] = number, change
        return number, change

    def __call__(self, word: bytes) -> int:
        if len(self.moves) > MOST_KNOWN:
            self.forget()
        state = total = 0
        for byte in word:
            key = state << 8 | byte
            state, change = self.moves.get(key) or self._compile(key)
            total += change
        return total


class TokenCounter(dict):
    """Tokens of texts; remembers the counts of short words."""

    def __init__(self, tokenizer: str):
        """``tokenizer``: content of a tokenizer's JSON file."""
        super().__init__()
        settings = json.loads(tokenizer)
        model, splitter = settings["model"], settings["pre_tokenizer"] or {}
        special = settings["added_tokens"]
        if (model["type"] != "BPE" or splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"]
                or not splitter.get("use_regex", True) or settings["normalizer"]
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in special)):
            raise ValueError("only byte-level BPE without a normalizer is supported")
        # The file writes bytes as visible characters: those of Latin-1 as they are, the others from U+0100 on.
        visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = [b for b in range(256) if b not in visible]
        byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.measure = WordTransducer([tuple(bytes(byte[c] for c in part) for part in pair) for pair in pairs])
        self.special = "|".join(re.escape(t["content"]) for t in sorted(special, key=lambda t: -len(t["content"])))

    def __missing__(self, word: bytes) -> int:
        tokens = self.measure(word)
        if len(word) <= CHUNK:
            if len(self) > MOST_KNOWN:
                self.clear()
            self[word] = tokens
        return tokens

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text (null: 0)."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if self.special:
            texts = pc.replace_substring_regex(texts.cast(pa.large_binary()), self.special, SPECIAL)
        ended = pc.binary_join_element_wise(texts.cast(pa.large_binary()), pa.scalar(TEXT_END, pa.large_binary()),
                                            pa.scalar(b"", pa.large_binary()))
        if not len(ended):
            return np.zeros(0, np.int64)
        _, offsets, data = ended.buffers()
        offsets = np.frombuffer(offsets, np.int64)[ended.offset:ended.offset + len(ended) + 1]
        stream = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
        ends = offsets[1:] - offsets[0]
        whole = np.flatnonzero(stream == SPECIAL[0])
        total = np.bincount(np.searchsorted(ends, whole, side="right"), minlength=len(ends))
        raw = stream.tobytes()
        for begin, end in _words(stream):
            words = map(raw.__getitem__, map(slice, begin.tolist(), end.tolist()))
            tokens = np.fromiter(map(self.__getitem__, words), np.int64, len(begin))
            total += np.bincount(np.searchsorted(ends, begin, side="right"), tokens, len(ends)).astype(np.int64)
        return total


@lru_cache(1)
def _compiled(tokenizer: str) -> TokenCounter:
    """One counter for all tasks of a Python worker."""
    return TokenCounter(tokenizer)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_tokens and over_limit,
    whether there are more than ``limit`` tokens.

    ``vocabulary`` is the path of a tokenizer's JSON file, of the byte-level BPE kind; it
    is read here and sent to the tasks.  Counts equal those of the tokenizers library
    without added tokens; the strings of special tokens count as one token wherever they
    stand in a text.  A null or empty text has no bytes and no tokens.  Repeated rows are
    counted one by one, other columns are not read.  Texts are read in blocks, so only the
    text itself and its longest word must fit in memory."""
    with open(vocabulary, encoding="utf-8") as file:
        tokenizer = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _compiled(tokenizer)
        for batch in batches:
            tokens = counter.count(batch["text"])
            size = pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], size, pa.array(tokens), pa.array(tokens > limit)],
                                             ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every stored document, by the vocabulary in $TOKENIZER_DIR."""
    return count_tokens(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
