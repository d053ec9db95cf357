-- Change-feed rows updated at or after 2024-07-01 UTC (365 days before 2025-07-01).
SELECT * FROM demographic_updates WHERE updated_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00'
