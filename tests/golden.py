"""A hand-built export folder whose backlog and reminders are worked out by hand.

All names, amounts and webhook URLs are made up for the tests; the URLs use
the reserved ``.invalid`` domain.
"""

from __future__ import annotations

import datetime as dt
import json

from milestone_billing.schemas import RAW_SCHEMAS

CUTOFF = "2024-01-01"
AS_OF = "2024-06-01"
W = dt.datetime(2024, 5, 1, 12, 0, 0)


def rel(i, label):
    return json.dumps([i, label], ensure_ascii=False)


def task(i, name, project, date_to, sale_line, date_from="false", task_type="milestone",
         active=True):
    return (i, task_type, active, name, project, date_from, date_to, sale_line, W)


ALFA = rel(1, "Alfa")
TASKS = [
    task(1, "Inventario", ALFA, "2024-06-08 18:00:00", rel(11, "L11"),
         date_from="2024-05-01 09:00:00"),
    task(2, "Diseño", ALFA, "2024-01-01 00:00:00", rel(12, "L12"), active=False),
    task(3, "Cierre", rel(2, "Beta "), "2024-06-01 23:59:59", rel(13, "L13")),
    task(4, "Pagado", ALFA, "2024-06-05 00:00:00", rel(14, "L14")),
    task(5, "Plan de soporte", ALFA, "2024-06-05 00:00:00", rel(12, "L12")),
    task(6, "Fase", rel(3, "Gamma evolutivo"), "2024-06-05 00:00:00", rel(12, "L12")),
    task(7, "Fase", rel(4, "Soporte Delta"), "2024-06-05 00:00:00", rel(12, "L12")),
    task(8, "Sin fecha", ALFA, "false", rel(12, "L12")),
    task(9, "Sin venta", ALFA, "2024-06-05 00:00:00", "false"),
    task(10, "Tarea", ALFA, "2024-06-05 00:00:00", rel(12, "L12"), task_type="task"),
    task(11, "Gratis", ALFA, "2024-06-05 00:00:00", rel(15, "L15")),
    task(12, "Reintegro", rel(5, "Épsilon"), "2024-05-31 00:00:00", rel(16, "L16")),
    task(13, "Descuento evolutivo", rel(6, "Zeta"), "2024-07-01 00:00:00", rel(17, "L17")),
    task(14, "Antiguo", ALFA, "2023-12-31 23:59:59", rel(12, "L12")),
    task(15, "Excedido", ALFA, "2024-06-05 00:00:00", rel(18, "L18")),
    task(16, "Gemelo", rel(7, "Eta"), "2024-06-11 08:00:00", rel(19, "L19")),
    task(17, "Gemelo", rel(7, "Eta"), "2024-06-11 17:00:00", rel(19, "L19")),
    task(18, "Huérfano", ALFA, "2024-06-05 00:00:00", rel(99, "L99")),
]

ARS, USD = rel(1, "ARS"), rel(2, "USD")


def sale(i, created, subtotal, currency=ARS):
    return (i, rel(100 + i, f"S{i}"), f"L{i}", created, float(subtotal), currency, W)


ORDER_LINES = [
    sale(11, "2023-12-31 23:00:00", 1000), sale(12, "2023-11-02 10:00:00", 500),
    sale(13, "2024-02-29 10:00:00", 300, USD), sale(14, "2024-03-01 10:00:00", 0.8),
    sale(15, "2024-03-01 10:00:00", 0), sale(16, "2024-03-01 10:00:00", 0),
    sale(17, "2024-03-01 10:00:00", -200), sale(18, "2024-03-01 10:00:00", 100),
    sale(19, "2024-03-01 10:00:00", 400),
]

MOVES = [
    (21, "F21", "out_invoice", "posted", "2024-03-28", rel(1, "C1"), 1.0, W),
    (22, "F22", "out_refund", "posted", "2024-05-02", rel(1, "C1"), 1.0, W),
    (23, "F23", "out_invoice", "posted", "false", rel(2, "C2"), 900.0, W),
    (24, "F24", "entry", "posted", "false", "false", 1.0, W),
]


def line(i, ids, move, date, currency, amount):
    return (i, ids, move, date, currency, float(amount), W)


MOVE_LINES = [
    line(31, [11], rel(21, "F21"), "2024-04-01", ARS, -300),
    line(32, [11], rel(22, "F22"), "2024-05-02", ARS, 100),
    line(33, [13, 12], rel(23, "F23"), "2024-04-03", USD, -100),
    line(34, [13], rel(24, "F24"), "2024-04-04", ARS, -150),
    line(35, [14], rel(21, "F21"), "2024-04-01", ARS, -0.1),
    line(36, [14], rel(21, "F21"), "2024-04-01", ARS, -0.7),
    line(37, [16], rel(22, "F22"), "2024-05-02", ARS, 40),
    line(38, [18], rel(21, "F21"), "2024-04-01", ARS, -120),
    line(39, [19], "false", "2024-04-01", "false", -100),
    line(40, [77, 11], rel(21, "F21"), "2024-04-01", ARS, -555),
    line(41, [78], rel(21, "F21"), "2024-04-01", ARS, -5),
    line(42, [], rel(21, "F21"), "2024-04-01", ARS, 9),
]

ROUTES = [
    (1, "Alfa", "https://hooks.invalid/alfa-old"),
    (2, "Beta", "https://hooks.invalid/beta"),
    (3, "Épsilon", "https://hooks.invalid/epsilon"),
    (4, "Zeta", "https://hooks.invalid/zeta-old"),
    (5, "Zeta", ""),
    (6, "Alfa", "https://hooks.invalid/alfa"),
]

# name, project, invoice currency, subtotal, invoiced, left, days, message
EXPECTED_REPORT = [
    ("Diseño", "Alfa", "", 500, 0, 500, -152, "DISEÑO, queda facturar un 100.0%"),
    ("Reintegro", "Épsilon", "ARS", 0, -40, 40, -1, "REINTEGRO, queda facturar un inf%"),
    ("Cierre", "Beta ", "ARS", 300, 150, 150, 0, "CIERRE, vence hoy y queda facturar un 50.0%"),
    ("Cierre", "Beta ", "USD", 300, 100, 200, 0,
     "CIERRE, vence hoy y queda facturar un 66.67%"),
    ("Inventario", "Alfa", "ARS", 1000, 200, 800, 7,
     "INVENTARIO, vence en 7 días y queda facturar un 80.0%"),
    ("Gemelo", "Eta", "", 400, 200, 200, 10,
     "GEMELO, vence en 10 días y queda facturar un 50.0%"),
    ("Descuento evolutivo", "Zeta", "", -200, 0, -200, 30,
     "DESCUENTO EVOLUTIVO, vence en 30 días y queda facturar un 100.0%"),
]

# project, webhook, overdue bullets, upcoming bullets
EXPECTED_OUTBOX = [
    ("Alfa", "https://hooks.invalid/alfa", 1, 1),
    ("Épsilon", "https://hooks.invalid/epsilon", 1, 0),
    ("Beta ", "https://hooks.invalid/beta", 0, 2),
]


def write_exports(spark, folder: str) -> str:
    """Write the golden tables as an export folder and return its path."""
    for table, rows in [("project_tasks", TASKS), ("order_lines", ORDER_LINES),
                        ("moves", MOVES), ("move_lines", MOVE_LINES),
                        ("webhook_routes", ROUTES)]:
        spark.createDataFrame(rows, RAW_SCHEMAS[table]).coalesce(1).write.mode("overwrite") \
            .parquet(f"{folder}/{table}.parquet")
    return folder
