import pytest

from basketry.functions.text import basket_tokens, fold_label, java_text


@pytest.mark.parametrize(
    "line, tokens",
    [
        ("a,b", ["a", "b"]),
        ("a,b,,", ["a", "b"]),
        (",a", ["", "a"]),
        ("a,,b", ["a", "", "b"]),
        ("", [""]),
        (",,", []),
        ("a,b\t7", ["a", "b"]),
        ("\t\t", [""]),
        ("a,b\r", ["a", "b"]),
        ("a,a ,A", ["a", "a ", "A"]),
        ("Tea\tbag", ["Tea"]),
        ("x:y,{X},2,10", ["x:y", "{X}", "2", "10"]),
    ],
)
def test_basket_tokens(spark, line, tokens):
    row = spark.createDataFrame([(line,)], "line string").select(basket_tokens("line").alias("t")).first()
    assert row["t"] == tokens


@pytest.mark.parametrize(
    "value, text",
    [
        (1.0, "1.0"),
        (0.5, "0.5"),
        (2 / 3, "0.6666666666666666"),
        (1e-4, "1.0E-4"),
        (0.001, "0.001"),
        (1e7, "1.0E7"),
        (1234567.0, "1234567.0"),
        (0.0, "0.0"),
        (1.5, "1.5"),
        (0.1 + 0.2, "0.30000000000000004"),
    ],
)
def test_java_text(value, text):
    assert java_text(value) == text


def test_fold_label():
    decomposed = "Vélo  Bin  bags "
    assert fold_label(decomposed) == "vélo bin bags"
    assert fold_label("  TEA ") == "tea"
    assert fold_label("   ") == ""
