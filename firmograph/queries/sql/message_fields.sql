SELECT m ->> 'mobile' AS mobile, m ->> 'channelId' AS channel_id, m ->> 'customerId' AS customer_id,
       m ->> 'smUuid' AS sm_uuid, m ->> 'ctime' AS ctime, m ->> 'batchId' AS batch_id,
       m ->> 'content' AS content, m ->> 'deliverResultReal' AS deliver_result_real
FROM (SELECT try_cast(raw_line AS JSON) AS m FROM message_lines)
