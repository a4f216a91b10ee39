"""Small edge-case input tables with many ties, duplicate keys, nulls and boundary values for every rule.

All data is synthetic, including the deliberately corrupted fields and lines.
"""

import random
from datetime import date, datetime, timedelta

from surveil.schemas import DISCHARGE_FIELDS

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
MISSING_VALUES = [None, "", "NA", "null", "#N/A N/A", " ", " NA"]
COUNTIES = ["01001", "01003", "01005", "02001", "02003"]
EDGE_CASE_COUNTIES = [
    "1001",
    f"\t01003{NBSP}",
    "010010",
    "1x01",
    "09001",
    "09003",
    "09005",
    "09009",
    "99999",
    "03001",
]
EDGE_CASE_DATES = [
    "2021-02-30",
    "2020-2-29",
    "2021-13-01",
    "21-03-09",
    "0000-01-01",
    "1900-01-01",
    "2032-1-1",
    "20210309",
    "2021-03-09 10:00",
    "2021-03-09T",
    "3/9/2021",
    "13/01/2021",
    "9-3-2021",
    "2021/03/09",
    "2021-03-09\n",
    f"{WIDE_SPACE}2021-03-10",
    "２０２１-03-09",
    "2020-12-31",
    "2022-01-01",
    "2023-12-30",
    "2019-12-31",
    "pending",
]
EDGE_CASE_NUMBERS = [
    "0",
    "-0.5",
    "120",
    "120.5",
    "121",
    "999",
    "-1",
    "+40",
    "4e1",
    "40.",
    ".5",
    "17.999",
    "18",
    "64.5",
    "65",
    "3.0",
    "45d",
    "inf",
    "Infinity",
    "1e999",
    "3000000000",
    "0x10",
    "４２",
    f" 41{NBSP}",
    "4 0",
    "1e300",
    "40.5",
]
EDGE_CASE_SEXES = [
    "M",
    "F",
    "m",
    "female",
    "MALE",
    " Male",
    "F\t",
    "0",
    "1",
    "2",
    "9",
    "Unknown",
    "U",
]
CONDITIONS = {"Salmonella": "A02.0", "E. Coli O157:H7": "A04.3", "Vibrio": "A05.4"}
EDGE_CASE_CONDITIONS = [
    "salmonella",
    f"SALMONELLA{NBSP}",
    "e. coli o157:h7",
    "Salmnoella",
    "salmonélla",
    "Salmonella infection",
    "Vibri",
    "Vibrix",
    "they're ill",
    "hepatitis a / shigella",
    'line one\r\nline "two", three',
    "émile's disease",
    "🦠 bug",
]
EDGE_CASE_CODES = [
    "a02.0",
    " A02.0",
    "A020",
    "A04.3 ",
    "A05.4",
    "A02.0,I10",
    ".",
    "U07.1",
    "z99",
    "9",
    "é1",
    "F32.1",
    "C34",
]
EDGE_CASE_ANSWERS = ["Unknown", "yes", "Yes ", "NO"]


class _RecordGenerator(random.Random):
    def field(self, typical_values: list, edge_cases: list = (), share: float = 0.2):
        return self.choice(
            [*edge_cases, *MISSING_VALUES] if self.random() < share else typical_values
        )

    def day(self) -> date:
        season_start = self.choice(
            [date(2021, 3, 1)] * 4 + [date(2020, 12, 20), date(2023, 6, 1)]
        )
        return season_start + timedelta(self.randrange(45))

    def moment(self) -> datetime:
        return datetime.combine(self.day(), datetime.min.time()) + timedelta(
            hours=self.choice([0, 23.99, 24 * 20])
        )

    def bill(self) -> dict:
        admit_date = self.day()
        los_days = self.randrange(-1, 6)
        return {
            "mrn": self.field(
                [f"MRN{n}" for n in range(60)], ["MRN0000000000", "mrn1", "MRN1 "], 0.1
            ),
            "admit_date": self.field(
                [admit_date.isoformat()], [*EDGE_CASE_DATES, f" {admit_date}"]
            ),
            "discharge_date": self.field(
                [(admit_date + timedelta(los_days)).isoformat()], EDGE_CASE_DATES, 0.1
            ),
            "los_days": self.field([str(los_days)], EDGE_CASE_NUMBERS),
            "primary_dx_icd10": self.field(["A02.0", "A02.0", "I10"], EDGE_CASE_CODES),
            "secondary_dx_icd10": self.field(["A04.3", "J18.9"], EDGE_CASE_CODES),
            "patient_age": self.field(["39", "40", "41", "42"], EDGE_CASE_NUMBERS),
            "patient_sex": self.field(["F"], EDGE_CASE_SEXES),
            "patient_zip": self.field(
                ["12345"],
                ["501", "0", "00000", "12 345", "123456", "12A45", "12345\n"],
                0.4,
            ),
            "facility_id": self.field(["FAC1", "FAC2", "FAC3"], ["fac1"], 0.1),
            "county_fips": self.field(["01001"] * 5 + COUNTIES, EDGE_CASE_COUNTIES),
        }

    def report(self) -> dict:
        condition = self.choice(["Salmonella"] * 4 + list(CONDITIONS))
        report_date = self.day()
        return {
            "case_id": self.field(
                [f"CASE{n}" for n in range(900)], ["CASE1", "case1"], 0.1
            ),
            "report_date": self.field(
                [
                    report_date.isoformat(),
                    f"{report_date:%m/%d/%Y}",
                    f"{report_date:%d-%m-%Y}",
                ],
                EDGE_CASE_DATES,
            ),
            "condition_name": self.field([condition], EDGE_CASE_CONDITIONS),
            "icd10_code": self.field([CONDITIONS[condition]], EDGE_CASE_CODES),
            "patient_age": self.field(["39", "40", "41", "5", "80"], EDGE_CASE_NUMBERS),
            "patient_sex": self.field(["Female", "Female", "Male"], EDGE_CASE_SEXES),
            "county_fips": self.field(["01001"] * 2 + COUNTIES, EDGE_CASE_COUNTIES),
            "outbreak_id": self.field([f"OB{n}" for n in range(30)], ["ob1"], 0.6),
            "hospitalized": self.field(["Yes", "Yes", "No"], EDGE_CASE_ANSWERS),
            "died": self.field(["No", "No", "Yes"], EDGE_CASE_ANSWERS),
            "source_lab": self.field(
                ["Lab A", 'Lab "B", north'],
                [" Clínica ", "a\\b", "#lab", "two\nlines", "x" * 5000],
            ),
        }

    def file_lines(self, existing_bills: list[dict]) -> list[tuple]:
        header = ",".join(DISCHARGE_FIELDS)
        headers = [
            header,
            BOM + header + "\r",
            header.upper(),
            header + ",",
            header + "\r\r",
            "",
            header,
            header,
        ]
        malformed_lines = [
            "",
            "\r",
            " ",
            header,
            "a,b",
            "," * 10,
            "," * 11,
            '"a' + "," * 10,
            'a"b' + "," * 10,
            '"a"b' + "," * 10,
        ]
        quoted_lines = [
            '"a,""b"""' + ',""' * 10 + "\r",
            '"NA"' + "," * 10 + "x\r\r",
            "a\rb" + "," * 10,
        ]
        rows = []
        for file_index, first_line in enumerate(headers):
            lines = [first_line]
            for _ in range(0 if file_index == 6 else 60):
                bill = self.choice(
                    [self.bill(), self.bill(), self.choice(existing_bills)]
                )
                record = ",".join(
                    (bill[name] or "").replace("\n", "") for name in DISCHARGE_FIELDS
                )
                lines.append(
                    self.choice(
                        [
                            record,
                            record + "\r",
                            self.choice(malformed_lines + quoted_lines),
                        ]
                    )
                )
            rows += [
                (f"file{7 - file_index}.csv", 2 * line_index + file_index % 2 + 1, line)
                for line_index, line in enumerate(lines)
            ]
        return rows

    def log_lines(self) -> list[tuple]:
        rows = []
        for log_name in ("a.log", "b.log", "c.log"):
            for line_no in range(1, 400):
                stage = self.choice(["load", "load", "rates: all"])
                timestamp = f"{self.moment():%Y-%m-%d %H:%M:%S},{line_no:03d}"
                check_name = self.choice(["Ages", "Ages", "Zip: 5 rows → odd"])
                dq_message = (
                    f"DQ | {check_name}: {self.choice([0, 10, 20, 21])} rows → x"
                )
                typical_messages = [
                    f"START: {stage}",
                    f"END: {stage}",
                    "Loaded 1,000 raw rows from x",
                    dq_message,
                    dq_message,
                    dq_message,
                ]
                edge_case_messages = [
                    "Loaded 0 raw rows",
                    "Loaded , raw rows",
                    "Loaded 500 raw rows",
                    "start: load",
                    "END: load ",
                    "DQ | x",
                ]
                level = self.choice(["INFO"] * 6 + ["WARNING", "ERROR", "info"])
                entry = f"  {level}   {self.field(typical_messages, edge_case_messages) or 'text'}"
                prefix = self.choice(
                    [timestamp] * 12
                    + [
                        "2021-02-30 01:00:00,000",
                        "2021-03-01 25:00:00,000",
                        f" {timestamp}",
                        "",
                    ]
                )
                rows.append((log_name, line_no, prefix + entry))
        return rows


def _make_denominators() -> list[tuple]:
    rows = [
        (county, year, 1600 + year % 3, 790, 800, 400, 300)
        for county in COUNTIES[:2]
        for year in range(2020, 2024)
    ]
    return rows + [
        ("1001", 2021, 1500, None, 900, 400, 300),
        ("01003", 2020, 1601, 790, 800, 400, 300),
        ("01005", 2020, 8000, 4000, 0, 1000, 7000),
        ("01005", 2021, None, None, None, None, None),
        ("01005", 2023, 9000, 4000, 5000, 1000, 1000),
        ("02001", 2021, 400_000, 200_000, 200_000, 90_000, 70_000),
        ("02001", 2022, 410_000, 200_000, 200_000, None, 70_000),
        ("02003", 2020, 0, 0, 0, 0, 0),
        ("02003", 2021, 32_000, 16_000, 16_000, 8000, 4000),
        ("03001", 2021, -700, 1, 1, 1, 1),
        (" 1001", 2021, 5, 1, 1, 1, 1),
    ]


def make_edge_case_tables(seed: int = 0) -> dict[str, list]:
    generator = _RecordGenerator(seed)

    def add_ingest_metadata(rows: list[dict]) -> list[dict]:
        row_numbers = generator.sample(range(1, 2 * len(rows)), len(rows))
        return [
            {**row, "row_no": row_no, "received_at": generator.moment()}
            for row, row_no in zip(rows, row_numbers, strict=True)
        ]

    bills = [generator.bill() for _ in range(700)]
    bills += generator.choices(bills, k=60) + [
        {**generator.bill(), "mrn": "MRN1", "admit_date": "2021-03-09"}
        for _ in range(300)
    ]
    updates = [
        (
            update_id,
            f"CASE{generator.choice([1, 1, 5000, *range(2, 90)])}",
            datetime(2021, 5, generator.randrange(1, 4)),
            generator.choice(["amend"] * 6 + ["retract", "retract", "Amend", "merge"]),
            generator.field(["Yes", "No"], EDGE_CASE_ANSWERS, 0.6),
            generator.field(["Yes", "No"], EDGE_CASE_ANSWERS, 0.6),
            generator.field(["OB1", "OB99"], share=0.7),
        )
        for update_id in range(300)
    ]
    mrns = [f"MRN{n}" for n in range(40, 140)]
    merge_chain = generator.sample([f"LINK{n}" for n in range(40)], 40)
    merge_pairs = [
        (
            generator.field(mrns, ["MRN0000000000"]) or "NA",
            generator.field(mrns, ["MRN0000000000"]),
        )
        for _ in range(70)
    ]
    county_successors = {
        "09001": "09002",
        "09002": "09004",
        "09004": "01001",
        "09003": "09005",
        "09005": "09007",
    }
    county_successors |= {"09007": "09005", "09009": "09009", "03001": "88888"}
    return {
        "hospital_discharges": add_ingest_metadata(bills),
        "disease_registry": add_ingest_metadata(
            [generator.report() for _ in range(1200)]
        ),
        "population_denominators": _make_denominators(),
        "discharge_file_lines": generator.file_lines(bills),
        "case_updates": updates + generator.choices(updates, k=40),
        "mrn_merges": [
            (*pair, generator.moment())
            for pair in [
                *merge_pairs,
                *zip(merge_chain, merge_chain[1:], strict=False),
                ("X", "X"),
            ]
        ],
        "link_reviews": [
            (
                n,
                generator.randrange(2400),
                generator.randrange(2000),
                generator.choice([0, 1, None, 2]),
            )
            for n in range(400)
        ],
        "run_log_lines": generator.log_lines(),
        "condition_crosswalk": [
            (code, name, "Bacterial") for name, code in CONDITIONS.items()
        ]
        + [
            ("A02.1", "Salmonella", "Bacterial"),
            ("A054", "Vibria", "Bacterial"),
            ("B15.9", "Hepatitis A", "Viral"),
        ],
        "county_code_changes": [
            (old, new, date(2019, 1, 1)) for old, new in county_successors.items()
        ],
        "county_neighbors": [
            ("01001", "01003"),
            ("01003", "01001"),
            ("01003", "01003"),
            ("01005", "02001"),
            ("77777", "01001"),
        ],
    }
