from tests.support.fixtures import empty_dir, sample_dir, spark, spread_out

__all__ = ["empty_dir", "sample_dir", "spark", "spread_out"]
