"""Tables updated incrementally from streams of game rows and downloads.

Corrections can arrive more than a year late and must still be applied, so no stream uses a watermark. The state
store holds one entry per player and season; per-game state is persisted in tables.
"""
