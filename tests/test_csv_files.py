"""Compare CSV record splitting with a character-by-character reference parser.

All test files are synthetic, including the malformed ones.
"""

import gzip
import random
from pathlib import PurePath

import pytest

from claimworks.plans.intake import split_csv_files
from claimworks.session import temporary_settings
from claimworks.sources.csv_files import _with_part_running_counts, read_lines
from tests.helpers import explain_plan, reference_csv_records, values

EDGE_CASE_FILES = {
    "empty": "",
    "blank_lines": "\n\r\n \n,\n",
    "returns": 'a\r\r\nb\rc\n"d\r"\n"e\r"\r\n"f\r\n\r\ng",h\n',
    "quotes": '""\n""""\n"\n"\n"""\n"""\n"a\n","\nb"\n"\\",\\\n',
    "no_last_ending": 'é😀,1\n"two\nlines"',
    "long_field": 'a\n"' + 'many "" lines,\n' * 2_000 + '",b\nc\n',
    "many_fields": ",".join(['"a"'] * 20_000) + "\n",
    "unclosed": 'a\n"b\nc"\nd,"e\nf\ng\n',
    "quote_in_bare_field": 'a\nb""c\n',
    "text_after_quote": '"a\nb"\n"c\nd"e\n"\n',
    "space_before_quote": 'a, "b"\n',
    "return_after_quote": '"a"\r,b\n',
    "two_strays": 'a\nb"\nc\nd"\n',
}


def make_random_csv(rng: random.Random) -> str:
    def random_field() -> str:
        text = "".join(rng.choices('ab,"\n\r\\ é', k=rng.randrange(6)))
        is_unquoted = not set(text) & set(',"\n') and rng.random() < 0.7
        return text if is_unquoted else '"' + text.replace('"', '""') + '"'

    records = (
        ",".join(random_field() for _ in range(rng.randint(1, 4))) for _ in range(25)
    )
    text = "".join(record + rng.choice(["\n", "\r\n"]) for record in records)
    for _ in range(rng.choice([0, 0, 1, 2])):
        offset = rng.randrange(len(text))
        text = f'{text[:offset]}"{text[offset:]}'
    return text


def with_max_partition_bytes(spark, size: int):
    partition_limit = {"spark.sql.files.maxPartitionNum": "8"}
    return temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(size), **partition_limit}
    )


@pytest.mark.parametrize("part_bytes", [7, 300, 1 << 20])
def test_records_are_independent_of_input_split_boundaries(spark, tmp_path, part_bytes):
    rng = random.Random(part_bytes)
    texts = EDGE_CASE_FILES | {f"random_{i}": make_random_csv(rng) for i in range(16)}
    texts = {name: text for name, text in texts.items() if len(text) < 300 * part_bytes}
    (tmp_path / "files").mkdir()
    for name, text in texts.items():
        (tmp_path / "files" / f"{name}.csv").write_bytes(text.encode())

    with with_max_partition_bytes(spark, part_bytes):
        num_splits = (
            read_lines(spark, str(tmp_path / "files")).select("part").distinct().count()
        )
        records = split_csv_files(
            spark, str(tmp_path / "files"), str(tmp_path / "split")
        )
    assert (num_splits > 30) == (part_bytes < 1_000)
    actual = sorted((PurePath(file).stem, *rest) for file, *rest in records.collect())
    assert actual == sorted(
        (name, *row) for name in texts for row in reference_csv_records(texts[name])
    )


def test_counts_lines_across_arrow_batches_without_shuffle(spark, tmp_path):
    path = tmp_path / "file.csv"
    text = EDGE_CASE_FILES["quotes"] * 20
    path.write_bytes(text.encode())
    small_batch_settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    with with_max_partition_bytes(spark, 40), temporary_settings(
        spark, small_batch_settings
    ):
        assert "Exchange" not in explain_plan(
            _with_part_running_counts(read_lines(spark, str(path)))
        )
        records = split_csv_files(spark, str(path), str(tmp_path / "split"))
    assert values(records.drop("file")) == [
        tuple(row) for row in reference_csv_records(text)
    ]
