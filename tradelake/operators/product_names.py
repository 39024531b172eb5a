"""Finding products by the words that describe them."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.codes import is_eight_digit
from tradelake.operators.ranking import MILLION
from tradelake.operators.silver import kept_lines
from tradelake.sources.landings import CURRENT_LINES_CTE


@lru_cache(maxsize=1)
def _accented_letters() -> tuple[str, str]:
    """Letters written as one character with their accents, and the same letters without them."""
    accented, plain = [], []
    for letter in map(chr, range(0xC0, 0x2000)):
        parts = unicodedata.normalize("NFD", letter)
        if len(parts) > 1 and letter.isalpha():
            accented.append(letter)
            plain.append(parts[0])
    return "".join(accented), "".join(plain)


def search_words(text: Column) -> Column:
    """The distinct words of a text, in lower case and without accents; words are runs of letters and digits."""
    plain = F.lower(F.regexp_replace(F.translate(text, *_accented_letters()), r"\p{M}+", ""))
    return F.array_distinct(F.regexp_extract_all(plain, F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1)))


def full_names(ncm_codes: DataFrame) -> DataFrame:
    """Every eight-digit code with the descriptions of its heading, its subheading and itself, joined.

    Many products are described only as 'Others'; their heading says of what.
    """
    names = ncm_codes.groupBy("codigo_ncm").agg(F.max("descricao_ncm").alias("name"))
    products = names.where(is_eight_digit("codigo_ncm")).select(F.col("codigo_ncm").alias("ncm_code"), F.col("name").alias("_8"))
    for digits in (4, 6):
        above = names.select(F.col("codigo_ncm").alias(f"_code{digits}"), F.col("name").alias(f"_{digits}"))
        products = products.join(above, F.substring("ncm_code", 1, digits) == F.col(f"_code{digits}"), "left")
    return products.select("ncm_code", F.concat_ws(" > ", "_4", "_6", "_8").alias("full_name"))


def product_search(lines: DataFrame, ncm_codes: DataFrame, search: str) -> DataFrame:
    """Products whose full name has every word of ``search``, with their imports in millions, largest first.

    A search without words finds nothing. Products never imported have 0 and no last year.
    """
    wanted = search_words(F.lit(search))
    found = full_names(ncm_codes).where(
        (F.size(wanted) > 0) & (F.size(F.array_except(wanted, search_words(F.col("full_name")))) == 0)
    )
    imports = kept_lines(lines).groupBy(F.col("co_ncm").alias("ncm_code")).agg(
        (F.sum("vl_fob") / MILLION).alias("usd"), F.max("co_ano").alias("last_year")
    )
    total = F.coalesce("usd", F.lit(0.0))
    # the window sees at most one row per product of the nomenclature
    return found.join(imports, "ncm_code", "left").select(
        F.row_number().over(Window.partitionBy().orderBy(total.desc(), "ncm_code")).alias("position"),
        "ncm_code",
        "full_name",
        total.alias("total_usd"),
        "last_year",
    )


PRODUCT_SEARCH_SQL = rf"""
WITH {CURRENT_LINES_CTE},
names AS (SELECT codigo_ncm, max(descricao_ncm) AS name FROM ncm_codes GROUP BY codigo_ncm),
products AS (
    SELECT codigo_ncm AS ncm_code,
           concat_ws(' > ', (SELECT name FROM names h WHERE h.codigo_ncm = left(p.codigo_ncm, 4)),
                     (SELECT name FROM names s WHERE s.codigo_ncm = left(p.codigo_ncm, 6)), name) AS full_name
    FROM names p WHERE regexp_full_match(codigo_ncm, '[0-9]{{8}}')
),
found AS (
    SELECT * FROM products
    WHERE list_contains(regexp_extract_all(lower(strip_accents(full_name)), '[\p{{L}}\p{{Nd}}]+'), 'medicamentos')
),
imports AS (
    SELECT co_ncm, sum(vl_fob) / 1000000.0::DOUBLE AS usd, max(co_ano) AS last_year
    FROM current_lines WHERE vl_fob > 0 GROUP BY co_ncm
)
SELECT CAST(row_number() OVER (ORDER BY coalesce(usd, 0) DESC, ncm_code) AS INTEGER) AS position,
       ncm_code, full_name, coalesce(usd, 0) AS total_usd, last_year
FROM found LEFT JOIN imports ON co_ncm = ncm_code
"""
