"""Operator wrappers that take only the documents DataFrame."""

from pyspark.sql import DataFrame

from tillbook.llm import bpe, mixing, packed_tokens
from tillbook.llm.block_naming import mark_exact_copies
from tillbook.llm.line_templates import drop_template_lines
from tillbook.llm.near_duplicates import mark_near_copies
from tillbook.llm.pseudonyms import pseudonymise
from tillbook.llm.quality import apply_quality_rules
from tillbook.llm.queries import BYTE_TOKENIZER
from tillbook.llm.repeated_passages import remove_repeated_passages
from tillbook.llm.token_counts import count_tokens
from tillbook.llm.vocabulary import get_tokenizer_path
from tillbook.scratch import create_scratch_dir


def write_and_read(docs: DataFrame) -> DataFrame:
    path = f"{create_scratch_dir(docs.sparkSession, 'trial')}/tokens"
    packed_tokens.write_tokens(docs, path, get_tokenizer_path(BYTE_TOKENIZER), end_id=0)
    return packed_tokens.read_tokens(docs.sparkSession, path)


OPERATORS = {
    "pseudonyms": lambda docs: pseudonymise(docs, b"made up for the test"),
    "quality": apply_quality_rules,
    "exact copies": mark_exact_copies,
    "near copies": mark_near_copies,
    "templates": drop_template_lines,
    "encoding": lambda docs: bpe.encode_and_decode(
        docs, get_tokenizer_path(BYTE_TOKENIZER)
    ),
    "token counts": lambda docs: count_tokens(docs, get_tokenizer_path(BYTE_TOKENIZER)),
    "token files": write_and_read,
    "mixing": lambda docs: mixing.plan_mix(
        docs, mixing.assign_round_robin_weights(docs, [1, 2])
    ),
    "passages": remove_repeated_passages,
}
