-- Each sample at every step, eval_t, whose five-minute window holds it.
SELECT *, unnest(generate_series((t + 29999999) // 30000000 * 30000000, t + 300000000, 30000000))
    AS eval_t
FROM ${finite_samples}
