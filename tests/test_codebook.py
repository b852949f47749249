"""Test that encoding a category scans only a small hash bucket, regardless of vocabulary size."""

from foldsmith.operators.encoding import UNSEEN_CODE, Codebook, EncoderModel
from tests.helpers import make_table, collect_column


def test_hashed_vocabulary_encodes_all_categories(spark):
    categories = [
        None,
        "",
        " ",
        "é",
        "日本語",
        "🙂",
        'quote"\\',
        *(f"street {i}" for i in range(500)),
    ]
    codebook = Codebook({category: code for code, category in enumerate(categories)})
    encoded_df = EncoderModel({"name": codebook}).transform(
        make_table(spark, name=[*categories, "new"])
    )
    assert collect_column(encoded_df, "name") == [*range(len(categories)), UNSEEN_CODE]
    assert max(map(len, codebook._buckets())) < 12
