"""Tree models for large tables, trained on histograms that Spark aggregates over binned rows.

MLlib caches on the order of a hundred bytes per row for each batch of trees and each boosted class.
Here a task's training rows are stored once, at about one byte per source column, and shared by all
its trees. Each pass over the rows adds a level to many trees; no single Spark task or driver ever
holds all rows.
"""
