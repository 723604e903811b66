"""Column names and value sets of the fuel-price survey data."""

from __future__ import annotations

# Header names of a published survey CSV, in the publisher's order.
SOURCE_COLUMNS = (
    "Regiao - Sigla",
    "Estado - Sigla",
    "Municipio",
    "Revenda",
    "CNPJ da Revenda",
    "Nome da Rua",
    "Numero Rua",
    "Complemento",
    "Bairro",
    "Cep",
    "Produto",
    "Data da Coleta",
    "Valor de Venda",
    "Valor de Compra",
    "Unidade de Medida",
    "Bandeira",
)

# Further header names that some published files have.
OPTIONAL_COLUMNS = ("Codigo Produto",)

# Period tags added to every stacked row: year and half (1 or 2) of the source file.
PERIOD_COLUMNS = ("ano_ref", "semestre_ref")


def plain_name(header: str) -> str:
    """Storage-friendly name of a header: ``"CNPJ da Revenda"`` -> ``"cnpj_da_revenda"``.

    Accents are dropped, letters lower-cased and every run of other characters
    becomes one underscore.
    """
    import re
    import unicodedata

    ascii_text = (
        unicodedata.normalize("NFKD", header).encode("ascii", "ignore").decode("ascii")
    )
    return re.sub(r"[^0-9a-z]+", "_", ascii_text.lower()).strip("_")


# Stacked survey rows as stored: plain names of the source columns plus the tags.
STACKED_COLUMNS = tuple(plain_name(c) for c in SOURCE_COLUMNS) + PERIOD_COLUMNS

# The columns of all published files as stored, without the tags.
RECORD_COLUMNS = tuple(plain_name(c) for c in SOURCE_COLUMNS + OPTIONAL_COLUMNS)

# The fourteen columns that cleaning keeps, as (stored name, clean name), in output order.
CLEAN_FROM_STACKED = (
    ("revenda", "revenda"),
    ("cnpj_da_revenda", "cnpj"),
    ("regiao_sigla", "regiao"),
    ("estado_sigla", "uf"),
    ("municipio", "cidade"),
    ("bairro", "bairro"),
    ("cep", "cep"),
    ("produto", "produto"),
    ("data_da_coleta", "data_coleta"),
    ("valor_de_venda", "valor_venda"),
    ("unidade_de_medida", "unidade_medida"),
    ("bandeira", "bandeira"),
    ("ano_ref", "ano_ref"),
    ("semestre_ref", "semestre_ref"),
)

# The same fourteen columns when the input keeps the publisher's header names.
CLEAN_FROM_SOURCE = (
    ("Revenda", "revenda"),
    ("CNPJ da Revenda", "cnpj"),
    ("Regiao - Sigla", "regiao"),
    ("Estado - Sigla", "uf"),
    ("Municipio", "cidade"),
    ("Bairro", "bairro"),
    ("Cep", "cep"),
    ("Produto", "produto"),
    ("Data da Coleta", "data_coleta"),
    ("Valor de Venda", "valor_venda"),
    ("Unidade de Medida", "unidade_medida"),
    ("Bandeira", "bandeira"),
    ("ano_ref", "ano_ref"),
    ("semestre_ref", "semestre_ref"),
)

CLEAN_COLUMNS = tuple(clean for _, clean in CLEAN_FROM_STACKED)

# A clean row needs all of these.
REQUIRED_COLUMNS = ("uf", "bairro", "produto", "data_coleta", "valor_venda")

# Columns appended to the typed target table, in its order (after the serial id).
LOAD_COLUMNS = (
    "revenda",
    "cnpj",
    "regiao",
    "uf",
    "cidade",
    "produto",
    "data_coleta",
    "valor_venda",
    "bandeira",
)

# Declared types of the target table.
TARGET_DDL = (
    "id BIGINT, revenda STRING, cnpj VARCHAR(14), regiao VARCHAR(2), uf VARCHAR(2), "
    "cidade STRING, produto STRING, data_coleta DATE, valor_venda DECIMAL(10,3), "
    "bandeira STRING"
)

# Text length limits and price precision of the target table.
TARGET_MAX_LENGTH = {"cnpj": 14, "regiao": 2, "uf": 2}
TARGET_PRICE_TYPE = "decimal(10,3)"

# Text that a CSV reader treats as a missing value (the pandas default set).
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Fuel names as the survey spells them.
ETHANOL = "ETANOL"
GASOLINE = "GASOLINA"

# Brand value of stations without a brand.
UNBRANDED = "BRANCA"
