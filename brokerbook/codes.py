"""Codes shared across feeds. Values match the spelling used by the upstream systems."""

from datetime import date

# Sentinel end date for open-ended records.
OPEN_END_DATE = date(2200, 1, 1)

# Broker code for the insurer's direct sales.
DIRECT_BROKER_CODE = "0000"

# Lines of business.
CREDIT = "CREDITO"
SURETY = "CAUCION"

# Country codes of the two domestic markets, and their business units.
SPAIN = "116"
PORTUGAL = "151"
DOMESTIC_UNITS = {SPAIN: "Spain", PORTUGAL: "Portugal"}

# Work-queue statuses. The terminal status is ENVIADA for transactions and ENVIADO for all other records.
PENDING = "PENDIENTE"
TXN_SENT = "ENVIADA"
SENT = "ENVIADO"

# Premium events.
ISSUED = "E"
COLLECTED = "C"
PART_COLLECTED = "CP"
ISSUE_CANCELLED = "AE"
COLLECTION_CANCELLED = "AC"

# Premium transaction event types: first policy year and renewal years.
FIRST_YEAR = "Emision"
RENEWAL_YEAR = "Renovacion"

# Line rejection reasons, in validation order.
INVALID_FORMAT = "Formato incorrecto"
MISSING_KEY = "Algun campo clave es nulo"
INVALID_DATE = "Alguna fecha con formato incorrecto"
INVALID_NUMBER = "Algun campo numerico no valido"
NOT_CONVERTIBLE = "Valor no convertible"
