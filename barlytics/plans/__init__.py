"""Runnable jobs: each reads the input tables from a folder, composes the operators and,
where the job maintains a table, writes it to a :class:`~barlytics.sources.store.TableStore`."""
