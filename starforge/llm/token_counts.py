"""Token totals by source, language and tokenizer version, kept up to date by changes.

Totals are sums, so a batch of changes only needs to add its own: documents that come in
count once, documents that leave count minus once, and a revised count is the old one
leaving and the new one coming in.  No document is counted again for what has not changed.

Each committed batch makes a new snapshot of the totals that also lists the batches in it.
A batch whose id is listed is not added again, so a job that failed half-way can simply
run once more; a snapshot that was not finished is never read.  One job commits at a time.

Null and empty texts have no tokens but count as documents; texts of any length are counted whole.  A null source or language is
a group of its own.  Groups whose totals are all zero disappear,
and no documents give no groups.
"""

import base64
import os
import re
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from starforge.llm.text_columns import map_record_batches
from starforge.llm.work_tables import stored
from starforge.operators.fsutil import exists, list_children
from starforge.session import read_input, run_folder

#: How the vocabularies' texts are split before pieces are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP = ("source", "lang", "tokenizer")
TOTALS = "source string, lang string, tokenizer string, n_docs long, n_tokens long"


#: Long runs of white space, which the split pattern would go through one level of recursion for each character.
LONG_SPACE = re.compile("(?<![{0}])[{0}]{{1000,}}".format("\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"))


def count_tokens(encoding, text: str) -> int:
    """Tokens of a text of any length.

    The split pattern makes one part of a run of white space, but for the last character where a
    word follows.  Long runs are cut out there and merged without the pattern.
    """
    n = at = 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        n += len(encoding.encode_ordinary(text[at:run.start()])) + len(encoding._encode_single_piece(text[run.start():end]))
        at = end
    return n + len(encoding.encode_ordinary(text[at:]))


def with_token_counts(documents: DataFrame, rank_file: str) -> DataFrame:
    """Add tokenizer, the vocabulary's name, and n_tokens, replacing columns of these names.

    The vocabulary is read once and sent to the tasks.
    """
    with open(rank_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    name = os.path.basename(rank_file).rsplit(".", 1)[0]
    kept = [i for i, column in enumerate(documents.columns) if column not in ("tokenizer", "n_tokens")]

    def run(batches):
        import tiktoken

        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value, special_tokens={})
        for batch in batches:
            counts = [count_tokens(encoding, text.as_py() or "") for text in batch.column(batch.schema.get_field_index("text"))]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), pa.array([name] * len(counts), pa.string()), pa.array(counts, pa.int64())],
                                             [*(batch.schema.names[i] for i in kept), "tokenizer", "n_tokens"])

    schema = StructType([documents.schema[i] for i in kept] + list(_parse_datatype_string("tokenizer string, n_tokens long")))
    return map_record_batches(documents, run, schema)


def added(counted: DataFrame) -> DataFrame:
    """Changes for documents that come in."""
    return counted.select(*GROUP, F.lit(1).alias("n_docs"), "n_tokens")


def removed(counted: DataFrame) -> DataFrame:
    """Changes for documents that leave, with the counts they had."""
    return counted.select(*GROUP, F.lit(-1).alias("n_docs"), (-F.col("n_tokens")).alias("n_tokens"))


def revised(old: DataFrame, new: DataFrame) -> DataFrame:
    """Changes for documents that were counted anew."""
    return removed(old).unionByName(added(new))


class TokenTotals:
    """The totals in a folder that all of the cluster's machines share."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _latest(self) -> tuple[int, str | None]:
        done = [name for name in list_children(self.spark, self.folder) if exists(self.spark, f"{self.folder}/{name}/batches/_SUCCESS")]
        return (int(done[-1].split("-")[0]), f"{self.folder}/{done[-1]}") if done else (0, None)

    def read(self) -> DataFrame:
        latest = self._latest()[1]
        return self.spark.read.schema(TOTALS).parquet(f"{latest}/totals") if latest else self.spark.createDataFrame([], TOTALS)

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Add the changes of a batch; False if the totals have that batch already."""
        number, latest = self._latest()
        batches = self.spark.createDataFrame([(batch_id,)], "batch_id string")
        if latest:
            earlier = self.spark.read.schema("batch_id string").parquet(f"{latest}/batches")
            if earlier.where(F.col("batch_id") == batch_id).limit(1).count():
                return False
            batches = earlier.unionByName(batches)
        sums = [F.sum(c).cast("long").alias(c) for c in ("n_docs", "n_tokens")]
        totals = self.read().unionByName(changes.groupBy(*GROUP).agg(*sums)).groupBy(*GROUP).agg(*sums).where("n_docs != 0 or n_tokens != 0")
        target = f"{self.folder}/{number + 1:09d}-{uuid.uuid4().hex[:8]}"
        totals.coalesce(1).write.parquet(f"{target}/totals")
        batches.coalesce(1).write.parquet(f"{target}/batches")
        return True


def corpus_token_totals(documents: DataFrame, labels: DataFrame, rank_file: str, other_languages_rank_file: str, folder: str) -> DataFrame:
    """Totals after three batches: all documents; those not in English counted anew with a vocabulary for many languages; toxic ones gone."""
    totals = TokenTotals(documents.sparkSession, folder)
    texts = documents.select("doc_id", "source", "lang", "text")
    first = stored(with_token_counts(texts, rank_file).drop("text"), "token-counts")
    totals.commit("documents", added(first))
    foreign = "coalesce(lang, '') != 'en'"
    anew = stored(with_token_counts(texts.where(foreign), other_languages_rank_file).drop("text"), "token-counts")
    totals.commit("other languages", revised(first.where(foreign), anew))
    toxic = labels.where("toxic = 1").select("doc_id").distinct()
    totals.commit("toxic documents", removed(first.where(f"not ({foreign})").unionByName(anew).join(toxic, "doc_id", "left_semi")))
    return totals.read()


def run_token_totals(spark, sf_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version."""
    vocabularies = os.environ["TOKENIZER_DIR"]
    return corpus_token_totals(read_input(spark, sf_dir, "documents"), read_input(spark, sf_dir, "labels"), f"{vocabularies}/byte_bpe_50k.tiktoken",
                               f"{vocabularies}/byte_bpe_multi_50k.tiktoken", run_folder(spark, "token-totals"))
