"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

Distinct words are encoded from left to right, by the longest token that can follow. A token can
follow another one when the two stay apart in a merge of their text. Just one row of tokens does
so all the way through a word, so where no token goes on, the last one gives way to a shorter one.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeflow.sources.tables import read_table

#: Encoded words and checked token pairs that a task keeps for its next texts; beyond it, it keeps the words of its present texts.
REMEMBERED_WORDS = 300_000
REMEMBERED_PAIRS = 500_000
#: Characters of text that are encoded together (a longer text alone).
BATCH_CHARACTERS = 1_000_000
_END = "\n"  # stands for the end-of-word mark; byte-level words never contain it
_NEVER = 1 << 60
#: The byte-level alphabet: printable Latin-1 characters stand for their bytes, characters from 256 on for the other bytes in order.
_PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_LETTERS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PLAIN)}


class WordEncoder:
    """Encodings of words under a vocabulary with ranked merges and an end-of-word mark."""

    def __init__(self, model: dict):
        mark = model["end_of_word_suffix"]
        word_end = lambda s: s[: -len(mark)] + _END if s.endswith(mark) and s != mark else s
        self.ids = {word_end(s): i for s, i in model["vocab"].items()}
        self.merges: dict[tuple[int, int], int] = {}
        self.born: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = map(word_end, pair if isinstance(pair, list) else pair.split(" "))
            pair = self.ids[left], self.ids[right]
            self.merges[pair] = rank
            self.born[self.ids[left + right]] = rank, *pair
        self.apart: dict[int, bool] = {}
        self.whole = lru_cache(None)(self._whole)
        #: The tokens that their own text is encoded as.
        self.tokens = {s: i for s, i in self.ids.items() if self.whole(i)}
        #: The length of the longest token that begins with the same four letters.
        self.longest: dict[str, int] = {}
        for s in self.tokens:
            if len(s) > 3:
                self.longest[s[:4]] = max(len(s), self.longest.get(s[:4], 0))

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The pieces that stand at one edge of ``token`` while it is merged, each with the rank that ends it."""
        pieces, ends = [], _NEVER
        while True:
            pieces.append((token, ends))
            if token not in self.born:
                return pieces
            ends, token = self.born[token][0], self.born[token][side]

    def _apart(self, left: int, right: int) -> bool:
        """Whether no merge crosses the border between two tokens (of equal merges, the leftmost comes first)."""
        for a, a_ends in self._edge(left, 2):
            for b, b_ends in self._edge(right, 1):
                rank = self.merges.get((a, b))
                if rank is not None and rank < a_ends and rank <= b_ends:
                    return False
        return True

    def _whole(self, token: int) -> bool:
        """Whether the token's own text is encoded as this token: its two halves must form, and then merge."""
        if token not in self.born:
            return True
        rank, left, right = self.born[token]
        if not (self.whole(left) and self.whole(right)):
            return False
        crossing = [
            self.merges[a, b]
            for a, a_ends in self._edge(left, 2)
            for b, b_ends in self._edge(right, 1)
            if (a, b) in self.merges and self.merges[a, b] < a_ends and self.merges[a, b] <= b_ends
        ]
        return min(crossing) == rank

    def encode(self, words: set[str]) -> dict[str, bytes]:
        """The token ids of every word, as 32-bit integers."""
        if len(self.apart) > REMEMBERED_PAIRS:
            self.apart = {}
        found, known, apart, longest = {}, self.tokens.get, self.apart, self.longest.get
        for word in words:
            text = word + _END
            size = len(text)
            tokens, starts, dead_ends = [], [], set()
            start, end = 0, min(size, longest(text[:4], 3))
            while start < size:
                while end > start:
                    token = known(text[start:end])
                    if token is not None and end not in dead_ends:
                        if not start:
                            break
                        pair = tokens[-1] << 32 | token
                        if (fits := apart.get(pair)) is None:
                            fits = apart[pair] = self._apart(tokens[-1], token)
                        if fits:
                            break
                    end -= 1
                else:
                    dead_ends.add(start)
                    tokens.pop()
                    start, end = starts.pop(), start - 1
                    continue
                tokens.append(token)
                starts.append(start)
                start, end = end, min(size, end + longest(text[end : end + 4], 3))
            found[word] = array("i", tokens).tobytes()
        return found


class TextEncoder:
    """Whole texts to token ids, as the vocabulary file's own normaliser and word splitter prescribe."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        parsed = json.loads(definition)
        tokenizer = Tokenizer.from_str(json.dumps(parsed | {"added_tokens": [], "model": parsed["model"] | {"vocab": {}, "merges": []}}))
        self.normalise = tokenizer.normalizer.normalize_str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.encoder = WordEncoder(parsed["model"])
        self.special = {t["content"]: array("i", [t["id"]]).tobytes() for t in parsed["added_tokens"]}
        self.special_strings = re.compile("(" + "|".join(map(re.escape, self.special)) + ")" if self.special else "(?!)")
        self.separators = re.compile("[\x1c-\x1f]")  # white space to str.split, but not to the splitter
        self.spaces = re.compile("[^\\S\x1c-\x1f]+")
        self.known: dict[str, bytes] = dict(self.special)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text, as 32-bit integers."""
        pieces = [self._pieces(text) for text in texts]
        used = set().union(*pieces)
        new = used.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known = self.special | {piece: self.known[piece] for piece in used.difference(new)}
        words = {piece: self._words(piece) for piece in new}
        distinct = set(chain.from_iterable(words.values()))
        ids = {word: self.known[word] for word in distinct.intersection(self.known) if word.isascii() and word.isalpha()}
        ids |= self.encoder.encode(distinct.difference(ids))
        for piece, own in words.items():
            self.known[piece] = ids[own[0]] if len(own) == 1 else b"".join([ids[w] for w in own])
        return [b"".join(map(self.known.__getitem__, own)) for own in pieces]

    def _pieces(self, text: str) -> list[str]:
        """Special tokens and the runs of text between them and white space (no rule of the splitter crosses white space)."""
        parts = self.special_strings.split(text) if "<" in text else [text]
        if len(parts) == 1 and not self.separators.search(text):
            return text.split()
        return list(chain.from_iterable([part] if k % 2 else self.spaces.split(part) for k, part in enumerate(parts)))

    def _words(self, piece: str) -> list[str]:
        """The words of a piece, in the byte-level alphabet; letters with commas or stops behind need no splitter."""
        piece = piece.lower() if piece.isascii() else self.normalise(piece)
        body = piece.rstrip(".,")
        if body.isalpha():
            word = body if body.isascii() else body.encode().decode("latin-1").translate(_BYTE_LETTERS)
            return [word, piece[len(body) :]] if len(body) < len(piece) else [word]
        return [word for word, _ in self.split(piece)]


@lru_cache(1)
def _encoder(definition: str) -> TextEncoder:
    return TextEncoder(definition)


def _definition(tokenizer: str | None) -> str:
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, tokenizer: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, tokens) and the columns in ``keep``, with the token ids of each whole ``text``; a null or empty text has none.

    ``tokenizer`` is the path of a vocabulary file of the tokenizers library (word-level BPE with an
    end-of-word mark), read where the job starts; by default word_bpe_49k.json in TOKENIZER_DIR.
    Special tokens are not added, but their strings in a text are encoded as such. Other columns of
    ``docs`` are ignored; repeated rows are encoded each."""
    shared = docs.sparkSession.sparkContext.broadcast(_definition(tokenizer))

    def run(batches):
        encoder = _encoder(shared.value)
        for batch in batches:
            texts = batch["text"].fill_null("")
            sizes = np.cumsum(pc.binary_length(texts).to_numpy())
            done = 0
            while done < len(batch):
                end = max(done + 1, int(np.searchsorted(sizes, (sizes[done - 1] if done else 0) + BATCH_CHARACTERS)))
                encoded = encoder.encode(texts.slice(done, end - done).to_pylist())
                ends = np.cumsum([0, *map(len, encoded)]) // 4
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)))
                kept = [batch[c].slice(done, end - done) for c in keep]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(done, end - done), tokens, *kept], ["doc_id", "tokens", *keep])
                done = end

    kinds = dict(docs.dtypes)
    kept = "".join(f", {c} {kinds[c]}" for c in keep)
    return docs.select("doc_id", "text", *keep).mapInArrow(run, f"doc_id {kinds['doc_id']}, tokens array<int>{kept}")


def decode_tokens(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, tokens, decoded): the text of each row's ``tokens``, special tokens included.

    A vocabulary file without a decoder, such as the default one, joins the tokens' names by a space."""
    definition = _definition(tokenizer)
    parsed = json.loads(definition)
    if parsed.get("decoder"):
        raise ValueError("only vocabularies without a decoder of their own are supported")
    names = {i: s for s, i in parsed["model"]["vocab"].items()} | {t["id"]: t["content"] for t in parsed["added_tokens"]}
    shared = encoded.sparkSession.sparkContext.broadcast([names.get(i, "") for i in range(max(names) + 1)])

    def run(batches):
        named = pa.array(shared.value, pa.string())
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ends = np.cumsum([0, *pc.list_value_length(part["tokens"]).fill_null(0).to_pylist()])
                texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), named.take(part["tokens"].flatten())), " ")
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["tokens"], texts], ["doc_id", "tokens", "decoded"])

    return encoded.mapInArrow(run, f"doc_id {dict(encoded.dtypes)['doc_id']}, tokens array<int>, decoded string")


def token_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    return decode_tokens(encode_texts(docs, tokenizer), tokenizer).select(
        F.col("doc_id"),
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("tokens", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests."""
    return token_digests(read_table(spark, data_dir, "documents"))
