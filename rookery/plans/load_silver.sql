SELECT * REPLACE (duration_minutes::DOUBLE AS duration_minutes) FROM ${loaded_silver}
