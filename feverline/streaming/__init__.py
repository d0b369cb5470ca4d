"""Structured Streaming jobs that update tables as report and forecast files arrive.

Reports can arrive a year late and must still be counted, so no watermarks are used. Results are
independent of input order and batching. Each stream checkpoints to `<output>/checkpoint` and writes
to `<output>/current`; restarting with the same output path resumes from the checkpoint.
Rolling means are stored in a `MergeOnReadTable` instead; read it with `reports.read_rolling_means`.
"""
