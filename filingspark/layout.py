"""The credit-register document layout: elements, attributes and their order.

One declarative description drives the read schemas, the renderer, the
child-order check and the schema-drift report, so a layout change is made
in one place.  Attribute order here is also the order in which the renderer
writes them.
"""

from __future__ import annotations

from pyspark.sql import types as T

ROOT_TAG = "Doc3040"
RECORD_TAG = "Cli"
OPERATION_TAG = "Op"

# Root element attributes, in delivery order.
ROOT_ATTRS = [
    "DtBase", "CNPJ", "Remessa", "Parte", "TpArq", "TotalCli",
    "NomeResp", "EmailResp", "TelResp", "MetodApPE", "MetodDifTJE",
]

# Client record attributes, in delivery order.
CLIENT_ATTRS = [
    "Cd", "Tp", "Autorzc", "PorteCli", "IniRelactCli", "FatAnual",
    "ClassCli", "TpCtrl", "CongEcon",
]

# Operation attributes written to deliveries, in delivery order.
OPERATION_ATTRS = [
    "IPOC", "Contrt", "Mod", "Cosif", "OrigemRec", "Indx", "PercIndx",
    "VarCamb", "CEP", "TaxEft", "DtContr", "VlrContr", "NatuOp", "DtVencOp",
    "ClassOp", "ProvConsttd", "DtaProxParcela", "VlrProxParcela",
    "QtdParcelas", "DiaAtraso", "DetCli", "CaracEspecial",
]
# Read from filings but never written back.
OPERATION_READ_ONLY_ATTRS = ["VlrContBr"]

# The 31 maturity bucket codes of the amounts-due element, in order.
BUCKET_CODES = [
    "20", "40", "60", "80", "110", "120", "130", "140", "150", "160", "165",
    "170", "175", "180", "190", "199", "205", "210", "220", "230", "240",
    "245", "250", "255", "260", "270", "280", "290", "310", "320", "330",
]
BUCKETS = [f"v{code}" for code in BUCKET_CODES]
# The 33 money measures of an operation: contract value, accounting value, buckets.
MEASURES = ["VlrContr", "VlrContBr"] + BUCKETS

COLLATERAL_ATTRS = ["Tp", "Ident", "PercGar", "VlrOrig", "VlrData", "DtReav"]
# Additional-information attributes in read order; the renderer writes
# Cd, Ident, Tp, Valor, Perc, Qtd.
INFO_ATTRS = ["Cd", "Ident", "Tp", "Valor", "Perc", "Qtd"]
ACCOUNTING_ATTRS = ["ClasAtFin", "EstInstFin", "VlrContBr", "TJE", "CartProvMin", "RendMes"]
STAGE_ATTRS = ["Motivo", "DtAlocacao"]
# Losses stand only in the wider layout, which also has several stages an operation.
LOSS_TAG = "Perda"
LOSS_ATTRS = ["Tp", "Valor", "DtPerda", "Descr"]

# Children of an operation in the mandated order, with their rank.
OPERATION_CHILDREN = ["Venc", "Gar", "Inf", "ContInstFinRes4966"]
CHILD_RANK = {name: rank for rank, name in enumerate(OPERATION_CHILDREN, start=1)}

# Every element the layout knows, with the attributes it knows.
KNOWN_ELEMENTS = {
    ROOT_TAG: ROOT_ATTRS,
    RECORD_TAG: CLIENT_ATTRS,
    OPERATION_TAG: OPERATION_ATTRS + OPERATION_READ_ONLY_ATTRS,
    "Venc": ["v"] + BUCKETS,
    "Gar": COLLATERAL_ATTRS,
    "Inf": INFO_ATTRS,
    "ContInstFinRes4966": ACCOUNTING_ATTRS,
    "Estagio": STAGE_ATTRS,
}


def _attrs(names: list[str]) -> list[T.StructField]:
    return [T.StructField(f"_{n}", T.StringType()) for n in names]


def root_schema() -> T.StructType:
    """Schema of the root element's attributes as read by ``from_xml``."""
    return T.StructType(_attrs(ROOT_ATTRS))


def client_schema() -> T.StructType:
    """Schema of a client start tag (attributes only; children are read per operation)."""
    return T.StructType(_attrs(CLIENT_ATTRS))


def operation_struct(repeated_stage: bool = False, loss_attrs: list[str] | None = None) -> T.StructType:
    """Nested schema of one operation element.

    ``repeated_stage`` reads every stage allocation and loss element as a list
    instead of keeping one.
    """
    stage = T.StructType(_attrs(STAGE_ATTRS))
    accounting_fields = _attrs(ACCOUNTING_ATTRS)
    if repeated_stage:
        accounting_fields.append(T.StructField("Estagio", T.ArrayType(stage)))
        loss = T.StructType(_attrs(loss_attrs or []) or [T.StructField("_VALUE", T.StringType())])
        accounting_fields.append(T.StructField(LOSS_TAG, T.ArrayType(loss)))
    else:
        accounting_fields.append(T.StructField("Estagio", stage))
    return T.StructType(
        _attrs(OPERATION_ATTRS + OPERATION_READ_ONLY_ATTRS)
        + [
            T.StructField("Venc", T.StructType(_attrs(["v"] + BUCKETS))),
            T.StructField("Gar", T.ArrayType(T.StructType(_attrs(COLLATERAL_ATTRS)))),
            T.StructField("Inf", T.ArrayType(T.StructType(_attrs(INFO_ATTRS)))),
            T.StructField("ContInstFinRes4966", T.StructType(accounting_fields)),
        ]
    )


def outline(kind: T.DataType, *kept: str) -> T.DataType:
    """The same elements, each with its first attribute alone: enough to tell whether a text is
    well formed, and read in about half the time.  The outer element has the attributes ``kept`` too."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(outline(kind.elementType))
    if not isinstance(kind, T.StructType):
        return kind
    elements = [T.StructField(f.name, outline(f.dataType)) for f in kind if not f.name.startswith("_")]
    attributes = [f for f in kind if f.name.startswith("_")]
    return T.StructType(attributes[:1] + [f for f in attributes[1:] if f.name[1:] in kept] + elements)
