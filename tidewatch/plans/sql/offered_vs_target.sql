-- Steady input-topic throughput against the configured target rate.
SELECT r.run_id, r.target_throughput, s.steady_mean AS achieved, s.steady_mean / r.target_throughput AS ratio,
       s.steady_mean / r.target_throughput >= 0.9 AS met
FROM runs r JOIN ({{steady_state_mean}}) s ON s.run_id = r.run_id AND s.topic = 'load-in'
WHERE r.target_throughput > 0
