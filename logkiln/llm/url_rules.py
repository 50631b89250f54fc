"""Allow and block rules for urls, looked up in a sorted array of digests.

A rule is a host and a path beginning, such as ``example.org/en/``; it fits the
host and its subdomains, and the longest fitting rule decides. The rules' 64-bit
hashes lie sorted in a file that every executor maps into memory, so a list of
many millions costs each worker no memory of its own. A hit counts only if the
stored rule text is equal too.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from logkiln.storage import fresh_dir


def rule_file(rules: Mapping[str, str]) -> bytes:
    """The rules as sorted hashes, text offsets, verdict flags and rule texts."""
    texts = sorted((r.encode() for r in rules), key=xxhash.xxh64_intdigest)
    hashes = np.array([xxhash.xxh64_intdigest(t) for t in texts], np.uint64)
    offsets = np.cumsum([0, *map(len, texts)], dtype=np.uint64)
    blocked = np.array([rules[t.decode()] == "block" for t in texts], np.uint8)
    return b"".join((np.uint64(len(texts)).tobytes(), hashes.tobytes(), offsets.tobytes(), blocked.tobytes(), *texts))


class RuleIndex:
    """A mapped rule file."""

    def __init__(self, path: str):
        self.file = np.memmap(path, np.uint8, "r")
        n = int(self.file[:8].view(np.uint64)[0])
        self.hashes = self.file[8:8 + 8 * n].view(np.uint64)
        self.offsets = self.file[8 + 8 * n:16 + 16 * n].view(np.uint64)
        self.blocked = self.file[16 + 16 * n:16 + 17 * n]
        self.texts = self.file[16 + 17 * n:]

    def find(self, texts: list[bytes]) -> list[str | None]:
        """The verdict of each text that is a rule."""
        found: list[str | None] = [None] * len(texts)
        probes = np.fromiter(map(xxhash.xxh64_intdigest, texts), np.uint64, len(texts))
        at = np.searchsorted(self.hashes, probes)
        for i in np.flatnonzero(at < len(self.hashes)):
            k = at[i]
            while k < len(self.hashes) and self.hashes[k] == probes[i]:  # equal hashes lie side by side
                if self.texts[int(self.offsets[k]):int(self.offsets[k + 1])].tobytes() == texts[i]:
                    found[i] = "block" if self.blocked[k] else "allow"
                    break
                k += 1
        return found


def _distribute(spark: SparkSession, content: bytes) -> str:
    """Put a file into the shared folder and on every executor; returns its name."""
    name = f"url-rules-{uuid.uuid4().hex}.bin"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{fresh_dir(spark, 'url-rules')}/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(content))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def judge_urls(pages: DataFrame, rules: Mapping[str, str], url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    The host is what follows the first ``://`` (ASCII letters in lower case), the
    path goes on to ``?`` or ``#``. A null url, or one without ``://``, has an
    empty host and path. Urls that no rule fits get a null rule and the
    ``default`` verdict. ``rules`` maps ``host/path`` to ``allow`` or ``block``.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    host = F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parsed = pages.drop("host", "path", "rule", "verdict").withColumns(
        {"host": host, "path": F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)})
    name = _distribute(pages.sparkSession, rule_file(rules))
    lengths = sorted({len(r) - r.index("/") for r in rules if "/" in r}, reverse=True)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex(SparkFiles.get(name))
        for batch in batches:
            hosts, paths = (batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("host", "path"))
            keys, owner = [], []
            for i, (h, p) in enumerate(zip(hosts, paths)):
                labels = h.split(".")
                for s in range(len(labels)):
                    suffix = ".".join(labels[s:])
                    keys += [suffix + p[:n] for n in lengths if n <= len(p)]
                owner += [i] * (len(keys) - len(owner))
            best: list[tuple[str | None, str]] = [(None, default)] * len(hosts)
            for i, key, verdict in zip(owner, keys, index.find([k.encode() for k in keys])):
                if verdict and (best[i][0] is None or len(key) > len(best[i][0])):
                    best[i] = key, verdict
            columns = [*batch.columns, pa.array([r for r, _ in best], pa.string()), pa.array([v for _, v in best], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "rule", "verdict"])

    return parsed.mapInArrow(judge, StructType(parsed.schema.fields + [StructField("rule", StringType()), StructField("verdict", StringType())]))
