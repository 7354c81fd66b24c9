SELECT earner_uuid, income_without_tips, referral_bonuses, income_excluding_referrals,
       income_including_referrals
FROM $final_results
