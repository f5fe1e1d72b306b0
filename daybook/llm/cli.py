"""Run a training-data operator on a Parquet table and write the resulting texts, ids or scores to a new directory."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from daybook import build_session
from daybook.llm import packing
from daybook.llm.exact_dedup import mark_exact_copies
from daybook.llm.html_extraction import extract_articles
from daybook.llm.jaccard_join import drop_near_duplicates, near_duplicate_classes
from daybook.llm.line_dedup import remove_repeated_chunks
from daybook.llm.lm_scoring import SuffixTreeModel, fit_suffix_tree
from daybook.llm.quality_rules import assess_quality
from daybook.llm.sentence_pieces import encode_pieces
from daybook.llm.substring_dedup import remove_repeated_windows
from daybook.llm.token_shards import write_shards

# Operator parameters with these type annotations are exposed as CLI options.
OPTION_TYPES = {"int": int, "float": float, "str": str}


def score_texts(docs: DataFrame, model_dir: str) -> DataFrame:
    """Compute each text's log10 probability using a saved ``fit_suffix_tree`` model."""
    return SuffixTreeModel.load(docs.sparkSession, model_dir).score(docs)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """Tokenize and pack documents into one row per sequence, with token ids and document start offsets."""
    pieces = packing.cut_into_pieces(docs, tokenizer_path, capacity, end_id)
    return packing.assemble_sequences(packing.pack_pieces(pieces, capacity))


OPERATORS = (
    extract_articles,
    assess_quality,
    remove_repeated_chunks,
    mark_exact_copies,
    near_duplicate_classes,
    drop_near_duplicates,
    remove_repeated_windows,
    fit_suffix_tree,
    score_texts,
    encode_pieces,
    pack_documents,
    write_shards,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the operator selected on the command line. Existing output is never overwritten."""
    options = vars(build_parser().parse_args(argv))
    operator, input_path, output_dir = (
        options.pop(name) for name in ("operator", "table", "folder")
    )
    df = (spark or build_session()).read.parquet(input_path)
    if operator is write_shards:
        write_shards(df, folder=output_dir, **options)
    elif operator is fit_suffix_tree:
        fit_suffix_tree(df, **options).save(output_dir)
    else:
        operator(df, **options).write.parquet(output_dir)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per operator, using the operator's docstring as help text."""
    parser = argparse.ArgumentParser(prog="python -m daybook.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="operator")
    for operator in OPERATORS:
        help_text = inspect.getdoc(operator).replace("``", "")
        subparser = subparsers.add_parser(
            operator.__name__, help=help_text.splitlines()[0], description=help_text
        )
        _add_arguments(subparser, operator)
    return parser


def _add_arguments(parser: argparse.ArgumentParser, operator: Callable) -> None:
    parser.set_defaults(operator=operator)
    parser.add_argument("table", help="the Parquet file or folder to read")
    parser.add_argument("folder", help="the new folder to write")
    for name, parameter in inspect.signature(operator).parameters.items():
        if name != "folder" and parameter.annotation in OPTION_TYPES:
            required = parameter.default is parameter.empty
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=OPTION_TYPES[parameter.annotation],
                required=required,
                default=argparse.SUPPRESS,
                help=None if required else f"default: {parameter.default}",
            )
