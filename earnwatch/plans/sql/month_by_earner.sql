-- Each earner's rows of the month as a sorted list, with their highest net and its status.
SELECT earner_uuid, list_sort(list(whole_row)) AS statements, max(net) AS net, max(status) AS status
FROM $scored_month AS whole_row
GROUP BY earner_uuid
