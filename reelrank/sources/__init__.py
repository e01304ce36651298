from reelrank.sources.tables import SCHEMAS, load_csv_dataset, read_table, scan_csv, write_csv

__all__ = ["SCHEMAS", "load_csv_dataset", "read_table", "scan_csv", "write_csv"]
