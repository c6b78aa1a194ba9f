"""Encoding and decoding with a SentencePiece vocabulary of the merging (BPE) kind."""

from __future__ import annotations

import codecs
import os
import pickle
import re
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from trailmark.llm.corpus import portions, read_documents

# Stands for a space in pieces, and before every text.
SPACE = "▁"
NEVER = float("-inf")
# Words and pairs of pieces that a process keeps before it starts anew.
CACHED_WORDS = 1_000_000

codecs.register_error("one-mark-a-byte", lambda e: ("�", e.start + 1))


class Found(dict):
    """Answers of a function, each worked out when it is first asked for."""

    def __init__(self, answer: Callable):
        super().__init__()
        self.answer = answer

    def __missing__(self, key):
        self[key] = found = self.answer(key)
        return found


@lru_cache(1)
def _restored(state: bytes) -> PieceVocabulary:
    """The same object for all tasks of a process, so that each can use what others have learnt."""
    return PieceVocabulary(*pickle.loads(state))


class PieceVocabulary:
    """Encoder and decoder for the pieces of a model.

    Encoding joins, again and again, the two neighbours whose union scores
    highest, the leftmost first, starting from single characters.  The result
    is found without joining: of every beginning of a word, only the last piece
    is stored.  It is the one piece ending there that would stay apart from the
    last piece before it, as neighbours that stay apart in pairs do so in any
    text.  The pieces are then read off from the end.

    Characters that no piece covers are written as the pieces of their bytes.
    """

    def __init__(self, scores: dict[str, float], ids: dict[str, int], byte_ids: list[int], hidden: set[int], unknown: int):
        self.scores, self.ids, self.byte_ids, self.hidden, self.unknown = scores, ids, byte_ids, hidden, unknown
        self._steps = Found(self._steps_to)
        self._written = Found(self._ids_of_piece)
        self._forget()

    def _forget(self) -> None:
        self._words, self._parts, self._apart = Found(self._ids_of_word), Found(self._ids_of_part), Found(self._stay_apart)

    def __reduce__(self):
        return _restored, (pickle.dumps((self.scores, self.ids, self.byte_ids, self.hidden, self.unknown)),)

    @classmethod
    def from_file(cls, path: str) -> PieceVocabulary:
        """Read a model whose only change to a text is the space put before it."""
        model = SentencePieceProcessor(model_file=path)
        everything = range(model.vocab_size())
        byte_ids = [i for i in everything if model.is_byte(i)]
        if model.normalize(" ﬁ  A ") != f"{SPACE}{SPACE}ﬁ{SPACE}{SPACE}A{SPACE}" or len(byte_ids) != 256:
            raise ValueError("only models with pieces for all bytes that leave texts as they are can be read")
        hidden = {i for i in everything if model.is_control(i)}
        usual = set(everything) - hidden - set(byte_ids) - {model.unk_id()}
        pieces = {model.id_to_piece(i): i for i in usual}
        return cls({piece: model.get_score(i) for piece, i in pieces.items()}, pieces, byte_ids, hidden, model.unk_id())

    @cached_property
    def _alphabets(self) -> list[str]:
        """Characters other than the space mark, in sets that no piece mixes.
        Those that stand alone in all pieces are left out."""
        alphabets: list[set[str]] = []
        for piece in self.scores:
            inner = set(piece.lstrip(SPACE))
            if len(inner) > 1 or len(piece) > 1 and inner:
                alphabets = [x for x in alphabets if x.isdisjoint(inner)] + [inner.union(*(x for x in alphabets if not x.isdisjoint(inner)))]
        return ["".join(sorted(x)) for x in alphabets]

    @cached_property
    def _splitters(self) -> tuple[re.Pattern, re.Pattern]:
        """Two ways to cut a text where no piece can reach across: quickly before
        spaces, and finely between alphabets too."""
        runs = [f"[{re.escape(x)}]+" for x in self._alphabets]
        if any(SPACE in x for x in self._alphabets):
            return re.compile(".+", re.DOTALL), re.compile("|".join([*runs, f"{SPACE}+", "."]), re.DOTALL)
        inner = f"{SPACE}*(?:{'|'.join(runs)})|" if runs else ""
        return re.compile(f"[ {SPACE}]*[^ {SPACE}]+|[ {SPACE}]+"), re.compile(f"{inner}{SPACE}+|.", re.DOTALL)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Finds every piece, and every character that pieces are made of."""
        automaton = ahocorasick.Automaton()
        for piece in self.scores.keys() | set("".join(self._alphabets)):
            automaton.add_word(piece, piece)
        automaton.make_automaton()
        return automaton

    def _steps_to(self, piece: str) -> list[tuple[float, str, str]] | None:
        """How a piece is joined from its characters: before each step, and at
        the end, the score of the next union, the first part and the last part.
        None if joining doesn't arrive at the piece."""
        parts, steps = list(piece), []
        while len(parts) > 1:
            best, at = max((self.scores.get(a + b, NEVER), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == NEVER:
                return None
            steps.append((best, parts[0], parts[-1]))
            parts[-at:-at + 2] = [parts[-at] + parts[-at + 1]]
        return [*steps, (NEVER, piece, piece)]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Whether two neighbouring pieces are built without a union across their
        border; with nothing at the left, whether the piece can be built at all.

        Both are followed step by step, the higher score first; of equal scores,
        the leftmost union goes first."""
        left, right = self._steps[pair[0]] if pair[0] else [(NEVER, "", "")], self._steps[pair[1]]
        return bool(left and right) and self._follow(left, right)

    def _follow(self, left: list, right: list) -> bool:
        i = j = 0
        while True:
            (next_left, _, end), (next_right, start, _) = left[i], right[j]
            across = self.scores.get(end + start, NEVER) if end else NEVER
            if across > next_left and across >= next_right:
                return False
            if next_left == next_right == NEVER:
                return True
            if next_left >= next_right:
                i += 1
            else:
                j += 1

    def _ids_of_word(self, word: str) -> bytes:
        return b"".join(map(self._parts.__getitem__, self._splitters[1].findall(word.replace(" ", SPACE))))

    def _ids_of_part(self, part: str) -> bytes:
        if len(part) == 1:
            return self._written[part]
        # The last piece up to each character; before the first, index -1, there is none.
        last, apart = [""] * (len(part) + 1), self._apart
        for end, piece in self._automaton.iter(part):
            if not last[end] and apart[last[end - len(piece)], piece]:
                last[end] = piece
        found, at = [], len(part) - 1
        while at >= 0:
            found.append(last[at])
            at -= len(last[at])
        return b"".join(map(self._written.__getitem__, reversed(found)))

    def _ids_of_piece(self, piece: str) -> bytes:
        """Ids of a piece, or of a character's bytes, 32 bits each."""
        found = [self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in piece.encode()]
        return np.array(found, np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, without marks for its begin and end; none if it is empty."""
        if len(self._words) > CACHED_WORDS or len(self._apart) > CACHED_WORDS:
            self._forget()
        words = self._splitters[0].findall(" " + text) if text else []
        return np.frombuffer(b"".join(map(self._words.__getitem__, words)), np.int32)

    @cached_property
    def _surfaces(self) -> list[bytes]:
        """What each id adds to a text."""
        surfaces = {i: piece.replace(SPACE, " ").encode() for piece, i in self.ids.items()}
        surfaces |= {i: bytes([b]) for b, i in enumerate(self.byte_ids)} | dict.fromkeys(self.hidden, b"") | {self.unknown: " ⁇ ".encode()}
        return [surfaces[i] for i in range(len(surfaces))]

    def decode(self, ids: list[int]) -> str:
        """The text of ids, without the space put before it.  Bytes that aren't
        UTF-8 become one U+FFFD each."""
        shown = [ids] if self.hidden.isdisjoint(ids) else [list(run) for hidden, run in groupby(ids, self.hidden.__contains__) if not hidden]
        text = "".join(b"".join(map(self._surfaces.__getitem__, run)).decode("utf-8", "one-mark-a-byte") for run in shown)
        first = shown[0][0] if shown and shown[0] else self.unknown
        return text[1:] if text[:1] == " " and first != self.unknown and first not in self.byte_ids else text


def encode_pieces(docs: DataFrame, vocabulary: PieceVocabulary, and_decode: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` of every row; a null or empty text has no ids.
    With ``and_decode``, also the ``text`` that the ids decode to.

    Other columns are ignored, repeated rows are encoded each, and texts may be
    of any length: the work grows in proportion."""
    names = ["doc_id", "ids", "text"][:3 if and_decode else 2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in portions(batch.column(1)):
                found = [vocabulary.encode(text.decode()) for text in texts]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                columns = [batch.column(0).slice(start, len(texts)), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))]
                if and_decode:
                    columns.append(pa.array([vocabulary.decode(ids.tolist()) for ids in found], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>" + (", text string" if and_decode else "")
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)


def decode_pieces(encoded: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """``encoded`` (with ``ids``) and the ``text`` of each row; null ids are an empty text."""

    @F.arrow_udf("string")
    def decoded(rows: pa.Array) -> pa.Array:
        return pa.array([vocabulary.decode(x.values.to_numpy().tolist() if x.is_valid else []) for x in rows], pa.string())

    return encoded.withColumn("text", decoded("ids"))


def piece_digests_query(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document and the text they decode to, as digests; the
    model is by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    vocabulary = PieceVocabulary.from_file(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = encode_pieces(read_documents(spark, data_dir), vocabulary, and_decode=True)
    return rows.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))
