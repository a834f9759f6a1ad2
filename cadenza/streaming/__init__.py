"""Structured Streaming loads: the line fact, daily revenue, running track sales and the invoice
fact upsert, all restartable from their checkpoints."""
