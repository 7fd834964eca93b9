from onblock.functions.csv_text import fits_schema, parse_line, split_fields
from onblock.schema import DOUBLE, INT, STRING, build_schema
from tests.helpers import collect_dicts
from tests.samples import table


def evaluate_on_lines(spark, column, lines):
    result_df = table(spark, "line string", [(line,) for line in lines]).withColumn(
        "found", column
    )
    return {row["line"]: row["found"] for row in collect_dicts(result_df)}


def test_fields_are_split_at_commas_outside_quotes(spark):
    expected = {
        'a,"b,c",': ["a", '"b,c"', ""],
        '"say ""x,y""", z': ['"say ""x,y"""', " z"],
        ",": ["", ""],
        '"x"' * 50_000: ['"x"' * 50_000],
    }

    assert evaluate_on_lines(spark, split_fields("line"), expected) == expected


def test_line_fits_schema_if_every_field_is_empty_or_correctly_typed(spark):
    # Synthetic lines, half of them intentionally malformed.
    valid_lines = [
        "1,a,2.5",
        ",,",
        '"-2147483648","a,b","NaN"',
        "1,12345678901,1e3",
        '"","",""',
    ]
    invalid_lines = [
        "1,a",
        "1,a,2,",
        "2022.0,a,1",
        "2147483648,a,1",
        '1,a,"1,204.00"',
        "1,a,n/a",
    ]
    is_valid = fits_schema("line", build_schema(year=INT, name=STRING, amount=DOUBLE))

    actual = evaluate_on_lines(spark, is_valid, [*valid_lines, *invalid_lines])

    assert actual == {
        **dict.fromkeys(valid_lines, True),
        **dict.fromkeys(invalid_lines, False),
    }


def test_parse_line_preserves_valid_fields_of_malformed_lines(spark):
    # Synthetic lines, all but the first intentionally malformed.
    quoted_commas = 'a"' + "," * 300_000 + '"b'
    expected = {
        '"7"," a ""b"", \\",-.5e1': (7, ' a "b", \\', -5),
        '2147483648,"",12d': (None, None, None),
        '1,5" nail,2,3': (1, '5" nail', 2),
        f"1,{quoted_commas},2": (1, quoted_commas, 2),
        "1": (1, None, None),
    }
    parsed_col = parse_line("line", build_schema(year=INT, name=STRING, amount=DOUBLE))

    actual = evaluate_on_lines(spark, parsed_col, expected)

    assert {line: tuple(fields.values()) for line, fields in actual.items()} == expected
