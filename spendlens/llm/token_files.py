"""Token ids as Arrow files of equal-length sequences, readable in place at any position.

Documents are ordered by id over the cluster's tasks.  Each task encodes its documents, appends
the end token to each, packs the ids back to back into sequences of a fixed length and writes two
Arrow IPC files:

* ``sequences-*.arrow``: ``ids fixed_size_list<uint16 or uint32>[length]`` and
  ``mask fixed_size_list<bool>[length]`` (false only on the padding that ends a file's last
  sequence), in record batches of equal size.  Buffers are not compressed, so a memory-mapped file
  gives every sequence and mask as a view without copying.
* ``documents-*.arrow``: ``doc_id, offset, n_tokens``, where ``offset`` counts ids from the start of
  the sequences file.

Files get unique names, and the list of those that belong to the output is itself written by
Spark, so a task that runs again after a lost executor leaves nothing behind that readers see.
"""

from __future__ import annotations

import os
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import read_table
from .storage import new_folder
from .words import texts_of

MANIFEST_SCHEMA = "shard long, n_documents long, n_tokens long, n_sequences long, sequences_file string, documents_file string"
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("offset", pa.int64()), ("n_tokens", pa.int64())])


# Byte-level vocabularies write bytes without a printable Latin-1 character as the characters from 256 on.
PRINTABLE = {b: 256 + n for n, b in enumerate(b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174))}


class WordEncoder:
    """Encodes texts by encoding each distinct word once.

    The vocabulary must treat white space as a mere separator, so that a text's ids are those of
    its white-space-separated words one after the other; ``check`` compares both ways on a text.
    Where the vocabulary ignores case, so does the memory.  It is bounded: after
    ``most`` words a new one starts, which takes over the words that still occur from the one before, so
    frequent words stay known.
    """

    def __init__(self, tokenizer_json: str, most: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_str(tokenizer_json), most
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.codes = [k.to_bytes(self.dtype.itemsize, "little") for k in range(self.tokenizer.get_vocab_size())]
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.ignores_case = ids("The QUICK Fox") == ids("the quick fox")
        # Whether the model alone, without the steps around it, gives the ids of words in small letters,
        # and whether a comma or full stop behind a word is encoded on its own.
        samples = ("a", "quick", "unthinkingly", "qzxv", "élève", "größe", "señor", "слово")
        self.plain = all(self._by_model(w.encode()) == np.array(ids(w), self.dtype).tobytes() for w in samples)
        self.marks = tuple(m for m in (b",", b".") if all(ids(w + m.decode()) == ids(w) + ids(m.decode()) for w in samples))
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode(self, text: bytes) -> bytes:
        """The text's ids, little-endian, in the smallest type that holds the vocabulary."""
        if self.ignores_case:
            small = text.lower()
            if not any(t in small for t in self.special):  # these are recognised only as they are written
                text = small
        words = text.split()
        found = list(map(self.known.get, words))
        if None in found:
            new = [k for k, ids in enumerate(found) if ids is None]
            self._know({words[k] for k in new})
            for k in new:
                found[k] = self.known[words[k]]
        return b"".join(found)

    def _know(self, words: set[bytes]) -> None:
        """Bring new words into memory."""
        if len(self.known) + len(words) > self.most:
            self.older, self.known = self.known, {}
        rest = []
        for w in words:
            ids = self.older.get(w)
            if ids is None and self.plain:
                body, mark = (w[:-1], w[-1:]) if w.endswith(self.marks) else (w, b"")
                ids = self._by_model(body)
                if ids is not None and mark:
                    ids += self._by_model(mark)
            if ids is None:
                rest.append(w)
            else:
                self.known[w] = ids
        for k in range(0, len(rest), 4096):
            self._learn(rest[k:k + 4096])

    def _by_model(self, word: bytes) -> bytes | None:
        """The ids of a word in small letters, or of a mark; None for words that need the steps before the model.

        The model sees each UTF-8 byte as one printable character.
        """
        if not (word.isalpha() and word.islower()) and word not in (b"", b",", b"."):
            text = word.decode(errors="replace")
            if self.ignores_case and max(text, default="") < "\u0130":  # beyond it, small letters depend on their neighbours
                text = text.lower()
            if not (text.isalpha() and text == text.lower() and is_normalized("NFC", text)):
                return None
            word = text.encode()
        return b"".join([self.codes[t.id] for t in self.tokenizer.model.tokenize(word.decode("latin-1").translate(PRINTABLE))])

    def _learn(self, words: list[bytes], together: int = 32) -> None:
        """Encode new words, several in one call, and cut the ids apart where the words end."""
        groups = [[w.decode(errors="replace") for w in words[k:k + together]] for k in range(0, len(words), together)]
        for g, found in enumerate(self.tokenizer.encode_batch([" ".join(x) for x in groups], add_special_tokens=False)):
            ids, starts = np.array(found.ids, self.dtype).tobytes(), [start for start, _ in found.offsets]
            at = end = 0
            for word, text in zip(words[g * together:], groups[g]):
                first, end = at, end + len(text) + 1
                at = bisect_left(starts, end, first)
                self.known[word] = ids[first * self.dtype.itemsize:at * self.dtype.itemsize]

    def check(self, text: str) -> None:
        whole = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()
        if whole != self.encode(text.encode()):
            raise ValueError("this vocabulary encodes white space, so words cannot be encoded apart")


@lru_cache(maxsize=1)
def encoder_of(tokenizer_json: str) -> WordEncoder:
    """One encoder for each Python worker, kept from task to task."""
    return WordEncoder(tokenizer_json)


class _SequenceWriter:
    """Packs ids into sequences; holds at most one record batch of them and one document."""

    def __init__(self, sink, dtype: np.dtype, length: int, rows: int):
        self.length, self.dtype, self.full = length, dtype, length * rows * dtype.itemsize
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.file, self.held, self.n_held, self.n_sequences = ipc.new_file(sink, self.schema), [], 0, 0

    def add(self, ids: bytes) -> None:
        self.held.append(ids)
        self.n_held += len(ids)
        if self.n_held >= self.full:
            data = b"".join(self.held)
            whole = len(data) - len(data) % self.full
            for at in range(0, whole, self.full):
                self._write(data[at:at + self.full])
            self.held, self.n_held = [data[whole:]], len(data) - whole

    def _write(self, data: bytes) -> None:
        ids = np.frombuffer(data, self.dtype)
        n = -(-len(ids) // self.length)
        padded = np.zeros(n * self.length, self.dtype)
        padded[:len(ids)] = ids
        mask = np.arange(n * self.length) < len(ids)
        self.file.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(padded), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length)], schema=self.schema))
        self.n_sequences += n

    def close(self) -> None:
        if self.n_held:
            self._write(b"".join(self.held))
        self.file.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1, length: int = 2048,
                      batch_rows: int = 256) -> DataFrame:
    """Write ``docs`` (doc_id, text; other columns are ignored) as token files below ``folder``.

    Returns the manifest: one row per pair of files, ``shard`` ascending with ``doc_id``.  A null or
    empty text has just the end token.  Rows with equal ``doc_id`` are all kept, ordered by text; a
    null ``doc_id`` comes first.  An empty table gives an empty manifest.  ``folder`` is a URI or
    path that every executor reaches; ``tokenizer_file`` is read on the driver and sent along.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        model = spark.sparkContext.broadcast(f.read())
    WordEncoder(model.value).check("Two  words,\n\tand 3 more.")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        encoder, shard, name = encoder_of(model.value), TaskContext.get().partitionId(), uuid.uuid4().hex
        end = np.array([end_id], encoder.dtype).tobytes()
        store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        store.create_dir(root, recursive=True)
        paths = [f"{root}/{kind}-{shard:06d}-{name}.arrow" for kind in ("sequences", "documents")]
        offset = n_docs = 0
        with store.open_output_stream(paths[0]) as a, store.open_output_stream(paths[1]) as b:
            out, index = _SequenceWriter(a, encoder.dtype, length, batch_rows), ipc.new_file(b, DOCUMENTS)
            batch = first
            while batch is not None:
                counts = []
                for text in texts_of(batch.column("text")):
                    ids = encoder.encode(text) + end
                    out.add(ids)
                    counts.append(len(ids) // encoder.dtype.itemsize)
                counts = np.array(counts, np.int64)
                index.write_batch(pa.record_batch([batch.column("doc_id").cast(pa.int64()), pa.array(offset + np.cumsum(counts) - counts), pa.array(counts)], schema=DOCUMENTS))
                offset, n_docs = offset + int(counts.sum()), n_docs + len(counts)
                batch = next((b for b in batches if b.num_rows), None)
            out.close()
            index.close()
        yield pa.RecordBatch.from_pylist([{"shard": shard, "n_documents": n_docs, "n_tokens": offset, "n_sequences": out.n_sequences,
                                           "sequences_file": os.path.basename(paths[0]), "documents_file": os.path.basename(paths[1])}])

    ordered.mapInArrow(write, MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def open_file(folder: str, name: str) -> ipc.RecordBatchFileReader:
    """Open a token file for random access; a local file is memory-mapped, so nothing is copied."""
    store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
    path = f"{root}/{name}"
    return ipc.open_file(pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path))


def sequence(reader: ipc.RecordBatchFileReader, k: int, batch_rows: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Sequence ``k`` of an open file: its ids, as a view of the file, and its mask."""
    batch = reader.get_batch(k // batch_rows)
    ids, mask = (batch.column(c)[k % batch_rows].values for c in ("ids", "mask"))
    return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)


def _stream(reader: ipc.RecordBatchFileReader) -> Iterator[np.ndarray]:
    for k in range(reader.num_record_batches):
        yield reader.get_batch(k).column("ids").flatten().to_numpy()


def read_documents(manifest: DataFrame, folder: str) -> DataFrame:
    """Every document back from the files: doc_id, start, n_tokens and the checksum of its ids.

    ``start`` counts the ids of all documents before it in the whole output.  ``ids_crc32`` is the
    CRC-32 of the ids as little-endian unsigned 32-bit integers.  One task reads one pair of files
    and holds one record batch of sequences at a time.
    """
    spark = manifest.sparkSession
    ship_package(spark)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    files = files.select("base", "sequences_file", "documents_file").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            blocks, index = _stream(open_file(folder, row["sequences_file"])), open_file(folder, row["documents_file"])
            block, at = np.empty(0, np.uint32), 0
            for k in range(index.num_record_batches):
                docs, sums = index.get_batch(k), []
                for left in docs.column("n_tokens").to_pylist():
                    crc = 0
                    while left:
                        if at == len(block):
                            block, at = next(blocks), 0
                        ids = block[at:at + left]
                        crc, at, left = zlib.crc32(ids.astype("<u4").tobytes(), crc), at + len(ids), left - len(ids)
                    sums.append(crc)
                start = pa.array(docs.column("offset").to_numpy() + row["base"])
                yield pa.RecordBatch.from_arrays([docs.column("doc_id"), start, docs.column("n_tokens"), pa.array(sums, pa.int64())],
                                                 names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_and_read_back(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    folder = new_folder(docs.sparkSession, "token-files")
    return read_documents(write_token_files(docs, folder, tokenizer_file), folder)


def run_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all documents, with each document's place and checksum read from them."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_and_read_back(read_table(spark, data_dir, "documents"), vocabulary)
