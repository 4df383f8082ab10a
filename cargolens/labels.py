"""Label values exactly as they appear in the shipment data.

Labels are data: they keep their Spanish spelling, and comparisons are exact
(case and spaces count).
"""

# Shipment status values written by the source system.
DELIVERED = "Entregado"
CANCELLED = "Cancelado"
IN_TRANSIT = "En Ruta"

# Status given to a kept order whose status is missing.
UNKNOWN = "Desconocido"

# Customer segment of wholesale buyers.
WHOLESALE = "Mayorista"

# Delivery compliance classes of an order.
ON_TIME = "A Tiempo"
LATE = "Atrasado"
PENDING = "En Tránsito / Pendiente"
