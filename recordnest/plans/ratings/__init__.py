"""Rating history jobs: upserts, validity period audits and migration models."""
