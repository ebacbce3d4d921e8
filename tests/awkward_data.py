"""Inject edge cases into a test dataset. All injected data is synthetic."""

from __future__ import annotations

from pathlib import Path

import duckdb

from riskloom.sources import schemas

_NON_NULL_COLUMNS = {
    "sk_id_curr",
    "sk_id_bureau",
    "row_no",
    "days_birth",
    "target",
    "applicant_id",
    "model_name",
    "set_name",
}

# Deliberately malformed files, keyed by delivery ID and file name.
EDGE_CASE_FILES = {
    (901, "application_train.csv"): [
        '\ufeff"DAYS_BIRTH",SK_ID_CURR,TARGET,"NOTE, ""free""",AMT_CREDIT,AMT_CREDIT,\r',
        '-9000,1,0,"a, ""b""", 1e3 ,text,\r',
        "-9000,1,1",
        "-9000,2,7",
        "-9000,2,1",
        "-9000,+3,99999999999",
        "-9000.0,4,0",
        "-9000,9223372036854775808,0",
        "-9000,5,0,,1e999",
        '-9000,6,"1",x,"NA"',
        "NULL,7,0",
        '-9000,8,0,"cut off',
        '-9000,8,0,5" disk',
        "-9000,8,0,,,,,overlong",
        '-9000,9,0,"' + 'long "" text, ' * 20_000 + '"',
        "   \r",
        "",
        "\t",
    ],
    (901, "application_test.csv"): [
        "SK_ID_CURR,DAYS_BIRTH,TARGET",
        "10,-1,junk",
        "\ufeff11,-1",
    ],
    (901, "installments_payments.csv"): [
        "DAYS_ENTRY_PAYMENT,DAYS_INSTALMENT,SK_ID_CURR,SK_ID_PREV",
        "-81,-90,1,5",
        "-65,-60,1,five",
        ",-30,1,5",
        "-6,-10,1,5",
        "0,-100,1,5,overlong",
        "1,0,404,5",
        "1,0,1.0,5",
        "x,0,10",
    ],
    (901, "bureau.csv"): ["SK_ID_CURR,SK_ID_BUREAU"],
    (902, "application_train.csv"): ['SK_ID_CURR,"TARGET', "1,0"],
    (902, "application_test.csv"): [" ", "1"],
    (902, "bureau.csv"): [None, "1,2"],
    (903, "Bureau.csv"): ["SK_ID_CURR", "1"],
}


def write_edge_case_dataset(source_dir: str, target_dir: Path) -> None:
    """Copy the tables from ``source_dir`` to ``target_dir``, injecting edge cases into each."""
    with duckdb.connect() as db:
        specs = (*schemas.REQUIRED_INPUTS, schemas.SCORE_LOG, schemas.DELIVERED_LINES)
        for spec in specs:
            db.execute(
                f"CREATE TABLE {spec.name} AS FROM '{source_dir}/{spec.name}.parquet'"
            )
        for spec in specs[:-1]:
            _inject_missing_values(db, spec)
        for spec in schemas.HISTORY_TABLES:
            if spec is not schemas.INSTALLMENTS:
                db.execute(
                    f"INSERT INTO {spec.name} FROM {spec.name} WHERE rowid % 19 = 0"
                )
        db.execute("""
            INSERT INTO application_test BY NAME
                SELECT * EXCLUDE (target) FROM application_train
                WHERE rowid < 10 AND sk_id_curr NOT IN (SELECT sk_id_curr FROM application_test);
            UPDATE application_train SET building_3 = NULL, wall_material = NULL, building_4 = 0.1;
            UPDATE application_test SET building_5 = 'NaN', occupation = NULL;
            UPDATE application_train
                SET gender = ['', 'it''s \\ ${x}', '\U0001f600', '\uff21'][rowid]
                WHERE rowid BETWEEN 1 AND 4;
            UPDATE bureau SET sk_id_curr = (SELECT min(sk_id_curr) FROM application_train)
                WHERE rowid % 3 = 0;
            UPDATE bureau SET sk_id_bureau = (SELECT min(sk_id_bureau) FROM bureau_balance)
                WHERE rowid % 3 = 1""")
        lines = [
            (delivery_id, file_name, line_no, text)
            for (delivery_id, file_name), file_lines in EDGE_CASE_FILES.items()
            for line_no, text in enumerate(file_lines, 1)
            if text is not None
        ]
        db.executemany("INSERT INTO csv_lines VALUES (?, ?, ?, ?)", lines)
        for spec in specs:
            db.execute(f"COPY {spec.name} TO '{target_dir}/{spec.name}.parquet'")


def _inject_missing_values(
    db: duckdb.DuckDBPyConnection, spec: schemas.TableSpec
) -> None:
    def build_assignment(name: str) -> str:
        nan_or_null = "'NaN'::DOUBLE" if spec.types[name] == "double" else "NULL"
        bucket = f"hash(rowid || '{name}') % 50"
        return f"{name} = CASE {bucket} WHEN 0 THEN NULL WHEN 1 THEN {nan_or_null} ELSE {name} END"

    assignments = [
        build_assignment(name) for name in spec.types if name not in _NON_NULL_COLUMNS
    ]
    db.execute(f"UPDATE {spec.name} SET {', '.join(assignments)}")
