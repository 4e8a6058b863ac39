"""Term and other rates stacked with their category, on pairs worked out by hand."""

from ratewire.layout import DEFAULT_LAYOUT as LAYOUT
from ratewire.operators.extract import BODY
from ratewire.operators.rates import category_union


def test_only_text_labels_with_numbers_of_the_two_records_stay(spark):
    term, other = LAYOUT.term_record, LAYOUT.other_record
    pairs = spark.createDataFrame(
        [
            ("a", term, 0, "Plazo 30", 9.334),
            ("a", term, 1, None, 5.0),  # a number where the label belongs
            ("a", other, 0, "Tasa mora", None),  # no number
            ("a", other, 1, "Tasa mora", 12.5),
            ("a", other, 2, "Tasa mora", 12.5),  # a repeated pair stays
            ("b", other + 1, 0, "Tasa mora", 1.0),  # another record
        ],
        f"{BODY} string, record_idx int, pair_idx int, label_txt string, value_num double",
    )
    rows = sorted(tuple(r) for r in category_union(pairs).collect())
    assert rows == sorted([
        ("a", LAYOUT.term_category, 0, "Plazo 30", 9.33),
        ("a", LAYOUT.other_category, 1, "Tasa mora", 12.5),
        ("a", LAYOUT.other_category, 2, "Tasa mora", 12.5),
    ])
