"""Synthetic test data for a camping shop, small enough to calculate expected results by hand."""

import json

# A2 is corrected within the file, A7 has no customer_id, and May has no valid orders.
ORDERS_CSV = """order_date,order_id,customer_id,status,product_id,quantity,total_amount
2025-03-03,A1,ines,completed,tent,2,1800
2025-03-14,A2,omar,pending,stove,1,240
2025-03-14,A2,omar,shipped,stove,1,220
2025-03-28,A3,ines,cancelled,mat,3,135.25
2025-04-09,A4,pia,completed,canoe,1,6400
2025-04-09,A5,omar,completed,mat,4,180
2025-04-30,A6,ravi,shipped,lamp,2,61.10
2025-05-02,A7,,completed,tent,1,900
2025-06-17,A8,ines,completed,map,6,48
"""
BUYERS = ("ines", "omar", "pia", "ravi", "sven")
PRICES = {
    "tent": 900,
    "stove": 315,
    "mat": 45,
    "canoe": 6400,
    "lamp": 30.55,
    "map": "ask us",
    "rope": 12,
}
CATEGORIES = {"canoe": "boats"}


def populate_raw_zone(raw_dir):
    customers = [f"{name}, {name.title()}@Shop.test" for name in BUYERS]
    products = [
        {
            "product_id": name,
            "product_name": name,
            "category": CATEGORIES.get(name, "camp/gear"),
            "price": price,
        }
        for name, price in PRICES.items()
    ]
    deliver(raw_dir / "orders", first=ORDERS_CSV)
    deliver(raw_dir / "customers", first="\n".join(["customer_id,email", *customers]))
    deliver(raw_dir / "products", first=json.dumps(products, indent=2))
    return str(raw_dir)


def deliver(landing_dir, **files):
    """Write files, passed as filename=content keyword arguments, to a raw zone directory."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    for filename, content in files.items():
        (landing_dir / filename).write_bytes(content.encode())
    return str(landing_dir)
