"""Synthetic adversarial test inputs, far dirtier than real data.

Values are sampled from short lists of edge cases to produce duplicate keys, tied scores and values exactly on
thresholds. The data is skewed: one school and one district each account for about a third of the rows.
"""

import math
import random
from pathlib import Path

from schoolmark import DEFAULT_RULES, labels
from schoolmark.sources import layouts
from tests.helpers import write_inputs

_NUMBERS = [
    "19",
    "19.9",
    "20",
    " 20.0 ",
    "40",
    "55",
    "56",
    "60",
    "61",
    "0",
    "-3",
    "1",
    ".5",
    "5.",
    "1e2",
    "3e10",
]
_INVALID_VALUES = [
    None,
    None,
    "",
    "-",
    "<16",
    "1,000",
    "1d",
    "NaN",
    "inf",
    "1e999",
    "45%",
    "\xa072\t",
    "５８",
]
_PERCENTS = [
    "70%",
    "50%",
    "45%",
    "44.9%",
    "1%",
    "0.5%",
    "0.5",
    "39",
    "61.5",
    "1",
    "100%%",
    "%",
    "-5",
    "12.25",
]
_FRACTIONS = ["0", "1", "0.1235", "0.5705", "0.285", "0.05", "0.9995", "1.5", "-0.0025"]
_NAMES = [
    None,
    "",
    " Elm ",
    "Elm",
    'The "Annex", K\\8',
    "Two\r\nlines",
    "École 🦉",
    "null",
]
_RATINGS = [
    None,
    None,
    "",
    "-",
    "Performance Plan",
    "performance plan",
    "Improvement Plan",
    "Priority Improvement Plan",
    "Priority  Improvement Plan",
    "TURNAROUND PLAN",
    "Improvement Plan, was Turnaround",
    "Insufficient State Data",
    "Insufficient; last rated\nPerformance",
    "Accredited",
]
_POINTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -1.0,
    0.0,
    25.0,
    45.0,
    50.0,
    70.0,
    70.1,
    104.5,
    400.0,
]


def write_adversarial_inputs(folder: Path, seed: int) -> str:
    rng = random.Random(seed)

    def random_code(cardinality: int, width: int) -> str | None:
        number = 7 if rng.random() < 0.4 else rng.randrange(cardinality)
        padded = str(number * 37).zfill(width)
        return rng.choice(
            [padded] * 25 + [None, "", str(number * 37), f" {padded}", f"{padded}é"]
        )

    def random_cell() -> dict | None:
        cell = {
            "text": rng.choice(_PERCENTS * 2 + _INVALID_VALUES),
            "kind": rng.choice(["text", "int", "float", None]),
        }
        return rng.choice([cell] * 9 + [None])

    def random_value(column: str, data_type: str) -> object:
        if column in ("sch_number", "school_number", "school_code"):
            return rng.choice([random_code(60, 6)] * 5 + ["ALL"])
        if column in ("dist_number", "district_number", "district_code"):
            return random_code(40, 5)
        if data_type == "struct":
            return random_cell()
        return rng.choice(_candidate_values(column, data_type))

    row_counts = {
        layouts.DETAIL: 4000,
        layouts.TOTALS: 1500,
        layouts.DISTRICT_DIRECTORY: 60,
        layouts.WORKBOOK_FILES: 0,
    }
    tables = {}
    for table_name, layout in layouts.input_layouts(DEFAULT_RULES).items():
        column_types = {
            column: data_type.typeName() for column, data_type in layout.types.items()
        }
        if table_name == layouts.DISTRICT_RATINGS:
            rating_columns = [
                "y2018_final_rating",
                "y2020_final_rating_carried",
                "y2024_final_rating",
            ]
            column_types |= dict.fromkeys(
                [*rating_columns, "y2024_preliminary_rating"], "string"
            )
        positions = rng.sample(range(-(10**4), 10**4), row_counts.get(table_name, 400))
        tables[table_name] = [
            {
                column: random_value(column, data_type)
                for column, data_type in column_types.items()
            }
            | {"row_order": position}
            for position in positions
        ]
    return write_inputs(folder, **tables)


def _candidate_values(column: str, data_type: str) -> list:
    values_by_column = {
        "indicator": ["ACH"] * 4 + ["GRO", "GRO", "PWR", "PWR", "ach", None],
        "subindicator": ["TOTAL"] * 4 + ["ACH", "Total", None],
        "subcategory": [
            *labels.REPORTED_GROUPS,
            "All Students",
            "All Students ",
            "4 YEAR",
            None,
        ],
        "subgroup": ["All", "All", "All", "FRL", "ELL", "IEP", "Asian", "all", None],
        "academic_year": [2019, 2020, 2021, 2022, 2023, 2023, 2024, 2024, 2031, None],
        "performance_tier": [*labels.TIERS, *labels.MEETING_TIERS, "turnaround", None],
        "locale_type": ["Urban", "Rural", "All", "Unknown", None],
        "school_type": ["Charter", "Traditional", "All", None],
    }
    if column in values_by_column:
        return values_by_column[column]
    if data_type != "string":
        return _POINTS if data_type == "double" else [None, 0, 1, 19, 20]
    if "rating" in column:
        return _RATINGS
    if column.endswith(("name", "_yn", "type", "county")):
        return _NAMES
    return (
        _FRACTIONS * 9 if column.startswith("pct_") else _NUMBERS * 2
    ) + _INVALID_VALUES
