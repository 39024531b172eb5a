"""A small landed CSV pair, read by name, through silver and the gold views.

The files hold leading-zero codes, Latin-1 text, a doubled quote, an extra
column, zero, negative and empty values, an unmatched code, a NULL state
and a tie. Values are made up for the test.
"""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from tradelake.operators import ranking, silver
from tradelake.sources.csv_files import landed_csv_paths, read_landed_csv
from tradelake.sources.nomenclature import nomenclature_dim, read_nomenclature_json

IMP_2024 = '''"CO_ANO";"CO_MES";"CO_NCM";"EXTRA";"CO_PAIS";"SG_UF_NCM";"VL_FOB"
"2024";"01";"30043929";"São ""x""";"249";"SP";60000000
"2024";"02";"30043929";"x";"023";"SP";40000000
"2024";"02";"01012100";"x";"063";"SP";250000
"2024";"03";"99999999";"x";"160";"SP";250000
"2024";"03";"30043929";"x";"249";"RJ";1500000000
"2024";"04";"27101921";"x";"249";"SP";0
"2024";"04";"27101921";"x";"249";"SP";-5
"2024";"05";"27101921";"x";"249";"SP";
'''

IMP_2025 = '''"CO_ANO";"CO_MES";"CO_NCM";"EXTRA";"CO_PAIS";"SG_UF_NCM";"VL_FOB"
"2025";"01";"30043929";"x";"249";"SP";800000000
"2025";"01";"27101921";"x";"249";"SP";2000000000
"2025";"02";"27101921";"x";"249";"MG";2800000000
"2025";"03";"27101921";"x";"249";;7000000
'''

NOMENCLATURE = [
    {"codigo_ncm": "30043929", "descricao_ncm": "Outros"},
    {"codigo_ncm": "27101921", "descricao_ncm": "Óleo diesel"},
    {"codigo_ncm": "01012100", "descricao_ncm": "Cavalos"},
    {"codigo_ncm": "3004", "descricao_ncm": "Medicamentos"},
]


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("landing")
    for name, text in [("IMP_2024.csv", IMP_2024), ("IMP_2025.csv", IMP_2025)]:
        (folder / name).write_bytes(text.encode("iso-8859-1"))
    (folder / "ncm.json").write_text(
        "\n".join(json.dumps(r, ensure_ascii=False) for r in NOMENCLATURE), encoding="utf-8"
    )
    lines = read_landed_csv(spark, landed_csv_paths(str(folder), [2024, 2025]))
    dim = nomenclature_dim(read_nomenclature_json(spark, os.path.join(folder, "ncm.json")))
    return lines, dim


def test_csv_is_read_by_header_name(landed):
    lines, _ = landed
    row = lines.where(F.col("co_mes") == 2).orderBy("co_ncm").first()
    assert row.co_ncm == "01012100"
    assert row.co_pais == "063"
    assert row.source_file == "IMP_2024.csv" and row.file_year == 2024
    assert lines.count() == 12


def test_silver_keeps_positive_values_and_attaches_descriptions(landed):
    lines, dim = landed
    rows = silver.silver_rows(lines, dim).collect()
    assert len(rows) == 9
    assert sum(r.ncm_description is None for r in rows) == 1
    assert {r.flow_type for r in rows} == {"IMPORT"}
    assert {r.source_year for r in rows} == {2024, 2025}


def test_product_ranking_for_sp(landed):
    lines, dim = landed
    got = [
        (r.year, r.ncm_code, r.ncm_description, r.total_usd, r.position)
        for r in ranking.product_ranking(silver.weighted_lines(lines, dim), "SP")
        .orderBy("year", "position")
        .collect()
    ]
    assert got == [
        (2024, "30043929", "Outros", 100.0, 1),
        (2024, "01012100", "Cavalos", 0.25, 2),
        (2024, "99999999", None, 0.25, 3),
        (2025, "27101921", "Óleo diesel", 2000.0, 1),
        (2025, "30043929", "Outros", 800.0, 2),
    ]


def test_missing_required_column_fails(spark, tmp_path):
    path = tmp_path / "IMP_2030.csv"
    path.write_bytes(b'"CO_ANO";"CO_MES";"CO_NCM"\n"2030";"01";"30043929"\n')
    with pytest.raises(ValueError, match="required"):
        read_landed_csv(spark, [str(path)])


def test_files_with_reordered_headers(spark, tmp_path):
    from tradelake.sources.csv_files import read_landed_csv_each

    (tmp_path / "IMP_2024.csv").write_bytes(IMP_2024.encode("iso-8859-1"))
    reordered = '"VL_FOB";"SG_UF_NCM";"CO_PAIS";"CO_NCM";"CO_MES";"CO_ANO"\n5;"SP";"249";"01012100";"02";"2023"\n'
    (tmp_path / "IMP_2023.csv").write_bytes(reordered.encode("iso-8859-1"))
    paths = [str(tmp_path / "IMP_2024.csv"), str(tmp_path / "IMP_2023.csv")]
    with pytest.raises(Exception):
        read_landed_csv(spark, paths).collect()
    rows = read_landed_csv_each(spark, paths).where("file_year = 2023").collect()
    assert [(r.co_ano, r.co_mes, r.co_ncm, r.co_pais, r.sg_uf_ncm, r.vl_fob) for r in rows] == [
        (2023, 2, "01012100", "249", "SP", 5)
    ]


def test_fractional_value_fails_the_read(spark, tmp_path):
    text = '"CO_ANO";"CO_MES";"CO_NCM";"CO_PAIS";"SG_UF_NCM";"VL_FOB"\n"2024";"01";"30043929";"249";"SP";12.5\n'
    (tmp_path / "IMP_2024.csv").write_bytes(text.encode("iso-8859-1"))
    with pytest.raises(Exception):
        read_landed_csv(spark, [str(tmp_path / "IMP_2024.csv")]).collect()
